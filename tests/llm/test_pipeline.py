"""The whole chain from documents to token ids. All texts are made up for the test."""

import numpy as np

import corpus_pipeline
from starcube.session import scratch_path


def test_each_stage_does_its_part(spark):
    rng = np.random.default_rng(17)

    def text(n: int = 80) -> str:
        return " ".join(rng.choice([f"term{i}" for i in range(3000)], n))

    item = text(30)
    clean = [text() for _ in range(300)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(clean)]
    rows += [(1000 + i, f"{text()} blarg zonk", "s0") for i in range(60)]  # toxic
    rows += [(2000 + i, clean[i], None) for i in range(40)]  # copies
    rows += [(3000 + i, f"{text()} {item} {text(20)}", "s1") for i in range(5)]  # leaks
    rows += [(4000, None, "s2"), (4001, "", None)]
    folder = scratch_path(spark, "pipeline-test")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'en' AS lang")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id % 2 = 0").selectExpr("doc_id", "int(doc_id BETWEEN 1000 AND 1999) AS toxic").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = docs
    seen = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
        seen.append({r.doc_id // 1000 for r in kept.select("doc_id").collect()})
    assert [1 in s for s in seen] == [False] * 3 and [3 in s for s in seen] == [True, True, False]
    # One of each group stays: 300 clean texts, and one for all without words.
    assert kept.count() == 301

    tokens = corpus_pipeline.run(spark, folder).collect()
    sizes = sum(len((t or "").split()) for t in clean)
    assert {r.doc_id // 1000 for r in tokens} <= {0, 2, 4}
    assert sum(r.n_tokens for r in tokens) > 1.4 * sizes
