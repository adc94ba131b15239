"""The pipeline on planted documents: bad ones go, clean ones come through."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(9)
    fresh = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    exam, copied = fresh(12), fresh(120)
    # Made-up texts and a made-up address.
    texts = {1: fresh(120), 2: copied, 3: copied, 4: f"{fresh(60)} {exam} {fresh(60)}", 5: f"{fresh(80)} mail x.y@mail.example.com {fresh(20)}", 6: "too short", 7: None, 8: "spam " * 100}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 4, 5], [1, 2, 4, 5], [1, 2, 5], [1, 2, 5]]
    final = {r.doc_id: r for r in docs.collect()}
    assert final[1].text == texts[1] and "[EMAIL]" in final[5].text and final[5].n_chars == len(final[5].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 2, 5}
