"""starcube: star-schema analytics on Spark.

Builds a movie-ratings star (one fact, five dimensions, three bridges) from
normalized sources, checks and loads it into a warehouse, aggregates its
measures by any named dimension, and runs stored analyses.
"""

__version__ = "0.1.0"
