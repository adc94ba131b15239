"""Shards hold every row once, in equal numbers and in a new order."""

from __future__ import annotations

from collections import Counter

from partpulse.llm import sharding


def test_rows_survive_and_shards_are_even(spark, tmp_path):
    rows = [(i, f"text {i} é", 5) for i in range(1003)] + [(None, None, None), (None, "", 1), (7, "text 7 é", 5), (9999, "x" * 500_000, 0)]
    docs = spark.createDataFrame(rows, "id long, text string, slot int")
    for bucket_bytes in (5_000, 1 << 30):
        got = sharding.write_shards(docs, "id", "text", 10, f"{tmp_path}/{bucket_bytes}", bucket_bytes=bucket_bytes).collect()
        assert Counter((r.id, r.text) for r in got) == Counter(r[:2] for r in rows)
        sizes = Counter(r.shard for r in got)
        assert set(sizes) == set(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
        for shard, n in sizes.items():
            assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
        ids = [r.id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.id is not None]
        assert sum(abs(a - b) == 1 for a, b in zip(ids, ids[1:])) < 30


def test_few_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert sharding.write_shards(docs.limit(0), "doc_id", "text", 4, f"{tmp_path}/none").count() == 0
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in sharding.sharded_documents(spark, str(tmp_path)).collect()}
    assert (got[1].size, got[1].text_crc32, got[2].size, got[2].text_crc32) == (17, 3904355907, 16, 0)
    assert {r.slot for r in got.values()} == {0} and len({r.shard for r in got.values()}) == 2
