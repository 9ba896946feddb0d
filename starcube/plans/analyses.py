"""The five stored analyses, their chart series and the batch runner.

Each analysis is a cube over the analytic star with a fixed column order,
row order and chart binding. ``run_analyses`` builds the star once, runs the
chosen tasks over it and saves each result and its chart points as CSV.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.functions import label_for
from starcube.model import Star
from starcube.operators.cube import ORDER_BY_DIMENSIONS, ORDER_BY_MEASURES, cube
from starcube.plans.movies import star_views
from starcube.sources.csv import read_csv, write_csv
from starcube.sources.sql import run_sql

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Chart:
    """How a result is drawn: chart kind, x and y columns, optional label column."""

    kind: str
    x: str
    y: str
    label: str | None = None


@dataclass(frozen=True)
class Analysis:
    index: int
    description: str
    measures: tuple[str, ...]
    dimensions: tuple[str, ...]
    columns: tuple[str, ...]
    chart: Chart
    order: str | None = ORDER_BY_MEASURES
    require: tuple[str, ...] = field(default_factory=tuple)
    sql: str | None = None

    def run(self, star: Star) -> DataFrame:
        """The result: from ``sql`` over the star's tables registered by
        name when given, otherwise from the cube parameters."""
        if self.sql is not None:
            spark = star.fact.sparkSession
            return run_sql(spark, star_views(star), self.sql).select(*self.columns)
        result = cube(star, self.measures, self.dimensions, require=self.require,
                      order=self.order)
        return result.select(*self.columns)


ANALYSES: tuple[Analysis, ...] = (
    Analysis(1, "Mean movie rating per genre, best first",
             ("averageRating",), ("genreName",), ("averageRating", "genreName"),
             Chart("bar", "genreName", "averageRating")),
    Analysis(2, "Mean movie rating per release year, ordered by rating",
             ("averageRating",), ("startYear",), ("averageRating", "startYear"),
             Chart("scatter", "startYear", "averageRating")),
    Analysis(3, "Mean rating and mean runtime per genre",
             ("averageRating", "averageRuntime"), ("genreName",),
             ("genreName", "averageRating", "averageRuntime"),
             Chart("scatter", "averageRuntime", "averageRating", "genreName"), order=None),
    Analysis(4, "Mean rating per birth year of credited people, one contribution per credit",
             ("averageRating",), ("birthYear",), ("birthYear", "averageRating"),
             Chart("scatter", "birthYear", "averageRating"),
             order=ORDER_BY_DIMENSIONS, require=("birthYear",)),
    Analysis(5, "Mean rating and mean runtime per release year, titles with both known",
             ("averageRating", "averageRuntime"), ("startYear",),
             ("startYear", "averageRating", "averageRuntime"),
             Chart("scatter", "startYear", "averageRuntime", "averageRating"),
             order=ORDER_BY_DIMENSIONS, require=("startYear", "runtimeMinutes")),
)

ANALYSIS_BY_INDEX = {a.index: a for a in ANALYSES}

# An example of SQL over the star tables: how votes spread over the decades.
DECADE_VOTES_SQL = """
SELECT startYear DIV 10 * 10 AS decade, COUNT(*) AS titles, SUM(numVotes) AS votes
FROM DimMovie JOIN Fact_MovieData USING (movieId)
WHERE startYear IS NOT NULL
GROUP BY 1
ORDER BY 1
"""


def analysis(index: int) -> Analysis:
    return ANALYSIS_BY_INDEX[index]


def chart_points(result: DataFrame, chart: Chart) -> DataFrame:
    """The points behind a chart: ``x``, ``y`` and an optional text ``label``.

    Floating-point labels show two decimals, others their text.
    """
    types = dict((f.name, f.dataType) for f in result.schema.fields)
    label = (label_for(chart.label, types[chart.label]) if chart.label
             else F.lit(None).cast("string"))
    return result.select(F.col(chart.x).alias("x"), F.col(chart.y).alias("y"),
                         label.alias("label"))


def all_chart_points(star: Star, tasks: Sequence[int] | None = None) -> DataFrame:
    """Chart points of several analyses in one table.

    ``x`` is given as text so that category and number axes fit one column;
    ``x_column`` and ``y_column`` say what the axes hold.
    """
    parts = []
    for a in select_tasks(tasks):
        points = chart_points(a.run(star), a.chart)
        parts.append(points.select(
            F.lit(a.index).alias("task_index"), F.lit(a.chart.kind).alias("kind"),
            F.lit(a.chart.x).alias("x_column"), F.lit(a.chart.y).alias("y_column"),
            F.col("x").cast("string").alias("x"), F.col("y").cast("double").alias("y"),
            "label"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def select_tasks(tasks: Sequence[int | str | Analysis] | str | None) -> list[Analysis]:
    """The analyses to run: all of them for ``None``, ``[]`` or ``"all"``,
    otherwise those given, in the order given: stored analyses by number, or
    ``Analysis`` objects of the caller's own. Unknown numbers are reported as
    a warning and skipped."""
    if tasks is None or tasks == "all" or (not isinstance(tasks, str) and len(tasks) == 0):
        return list(ANALYSES)
    if isinstance(tasks, str):
        tasks = [tasks]
    chosen = []
    for t in tasks:
        if isinstance(t, Analysis):
            chosen.append(t)
            continue
        if t == "all":
            chosen.extend(ANALYSES)
            continue
        try:
            chosen.append(ANALYSIS_BY_INDEX[int(t)])
        except (KeyError, ValueError):
            log.warning("unknown analysis task %r skipped; known tasks: %s", t,
                        ", ".join(str(a.index) for a in ANALYSES))
    return chosen


def tables_read(star: Star, chosen: Sequence[Analysis]) -> list[str]:
    """The star tables the chosen analyses read: the fact and the tables of
    the hops their dimensions, measures and filters reach."""
    model, carried = star.model, star.fact_carries
    if any(a.sql is not None for a in chosen):
        return list(star.tables)
    hops: list[str] = []
    for a in chosen:
        attrs = ([model.dimension(d).hop for d in a.dimensions]
                 + [model.measure(m).hop for m in a.measures]
                 + [model.attribute_hop(r) for r in a.require])
        for hop in attrs:
            hops += model.hop_path(hop, carried)
    return list(dict.fromkeys([model.fact] + [model.hop(h).table for h in hops]))


def run_analyses(spark: SparkSession, star: Star, output_dir: str,
                 tasks: Sequence[int | str] | str | None = None) -> DataFrame:
    """Run the chosen analyses over one shared star and save their results.

    Each result goes to ``<output_dir>/analysis_<n>`` as one header CSV in
    the result's row order, and its chart points to
    ``<output_dir>/analysis_<n>_chart``; rerunning replaces them. Tables
    are reduced to the columns the model uses. Those that several tasks read
    are deduplicated once and persisted (memory, then disk) while the tasks
    run; a lost block is recomputed from its lineage. Returns one row per
    task run: ``task_index`` and ``row_count``, the rows written.
    """
    chosen = select_tasks(tasks)
    uses = Counter(n for a in chosen for n in tables_read(star, [a]))
    tables = {n: star.rows(n, star.model.columns_of(n, star.fact_carries)) for n in uses}
    held = [tables[n].persist(StorageLevel.MEMORY_AND_DISK) for n, tasks in uses.items() if tasks > 1]
    shared = Star(star.model, tables, star.fact_carries)
    rows = []
    try:
        for a in chosen:
            result = a.run(shared)
            path = f"{output_dir.rstrip('/')}/analysis_{a.index}"
            write_csv(result, path, single_file=True)
            written = read_csv(spark, path, result.schema)
            write_csv(chart_points(written, a.chart), f"{path}_chart", single_file=True)
            rows.append((a.index, written.count()))
    finally:
        for df in held:
            df.unpersist()
    return spark.createDataFrame(rows, "task_index INT, row_count BIGINT")
