"""Title versions over deliveries with gaps, changes and repeats. Titles are made up for the test."""

from pyspark.sql.classic.dataframe import DataFrame

from starcube.plans import history
from starcube.session import scratch_path

DELIVERIES = [
    [("a", 1.0, 5), ("b", None, 5), ("c", 3.0, 5), ("c", 3.0, 5)],
    [("a", 1.0, 5), ("b", 2.0, 5), ("d", 4.0, 5)],
    [("a", 1.5, 5), ("b", 2.0, 5), ("c", 3.0, 5)],
    [],
]


def test_versions_follow_the_deliveries(spark):
    root = scratch_path(spark, "history")
    given = [spark.createDataFrame(rows, "movieId string, averageRating double, version_of int") for rows in DELIVERIES]

    def rows(delivery):
        found = history.title_history(spark, root, given[0], delivery).orderBy("movieId", "version").collect()
        return [tuple(r)[:6] for r in found]

    for number, titles in enumerate(given[:3], 1):
        history.take_delivery(spark, root, titles, number)
    want = [("a", 1, 1, 2, False, 1.0), ("a", 2, 3, 3, True, 1.5), ("b", 1, 1, 1, False, None), ("b", 2, 2, 3, True, 2.0),
            ("c", 1, 1, 1, False, 3.0), ("c", 2, 3, 3, True, 3.0), ("d", 1, 2, 2, False, 4.0)]
    assert rows(3) == want
    history.take_delivery(spark, root, given[2], 3)
    assert rows(3) == want
    history.take_delivery(spark, root, given[3], 4)
    assert rows(4) == [(*r[:4], False, r[5]) for r in want]


def test_a_delivery_shuffles_its_titles_once(spark, monkeypatch):
    root, plans = scratch_path(spark, "history"), []
    titles = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "movieId string, numVotes int")
    history.take_delivery(spark, root, titles, 1)
    write = DataFrame.write.fget
    monkeypatch.setattr(DataFrame, "write", property(
        lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or write(rows)))
    history.take_delivery(spark, root, titles, 2)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2]
