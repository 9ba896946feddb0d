"""The batch runner: task selection, saved results and chart points."""

import logging

from starcube.plans import analyses as an
from starcube.plans.movies import analytic_star
from starcube.session import scratch_path
from starcube.sources.csv import read_csv_in_order, read_csv_text
from tests.fixture_data import sources


def test_runs_chosen_tasks_in_order_and_skips_unknown(spark, caplog):
    out = scratch_path(spark, "analyses-test")
    star = analytic_star(sources(spark))
    with caplog.at_level(logging.WARNING):
        report = an.run_analyses(spark, star, out, tasks=[5, 9, 1]).collect()
    assert [(r.task_index, r.row_count) for r in report] == [(5, 1), (1, 2)]
    assert any("9" in rec.getMessage() for rec in caplog.records)
    saved = read_csv_in_order(spark, f"{out}/analysis_1").collect()
    assert [(r.position, r.genreName) for r in saved] == [(1, "Drama"), (2, "Crime")]
    chart = read_csv_text(spark, f"{out}/analysis_5_chart").collect()
    assert [tuple(r) for r in chart] == [("2000", "100", "8.50")]


def test_default_selection_is_all_five():
    assert [a.index for a in an.select_tasks(None)] == [1, 2, 3, 4, 5]
    assert [a.index for a in an.select_tasks([])] == [1, 2, 3, 4, 5]
    assert [a.index for a in an.select_tasks("all")] == [1, 2, 3, 4, 5]


def test_tasks_can_be_written_in_sql(spark):
    out = scratch_path(spark, "analyses-sql-test")
    star = analytic_star(sources(spark))
    task = an.Analysis(
        6, "Votes per title type", (), (), ("titleType", "votes"),
        an.Chart("bar", "titleType", "votes"),
        sql="SELECT m.titleType, SUM(f.numVotes) AS votes FROM Fact_MovieData f "
            "JOIN DimMovie m ON f.movieId = m.movieId GROUP BY m.titleType ORDER BY votes DESC")
    report = an.run_analyses(spark, star, out, tasks=[task, 3]).collect()
    assert [(r.task_index, r.row_count) for r in report] == [(6, 2), (3, 2)]
    saved = read_csv_in_order(spark, f"{out}/analysis_6").collect()
    assert [(r.titleType, r.votes) for r in saved] == [("movie", "4000000005"), ("short", "10")]


def test_sql_task_sees_each_row_once(spark):
    from tests.fixture_data import ROWS
    doubled = {name: rows + rows for name, rows in ROWS.items()}
    star = analytic_star(sources(spark, doubled))
    task = an.Analysis(7, "Titles", (), (), ("n",), an.Chart("bar", "n", "n"),
                       sql="SELECT COUNT(*) AS n FROM Fact_MovieData")
    assert task.run(star).collect()[0].n == 4
