"""The movie-ratings warehouse: star model, builds, loads, cubes and analyses."""
