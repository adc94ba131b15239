"""SimHash fingerprints and groups against brute force on small inputs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from partpulse.llm import simhash
from partpulse.llm.components import connected_components


def brute_fingerprint(text, k):
    words = (text or "").split()
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(nodes, near):
    """Smallest reachable node of each node."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


def test_fingerprints_and_spark_hash(spark):
    texts = ["", None, "one", "One two", "a b c", "É a B c d a b c", "x " * 500, " \n "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r[0]: r[1] % 2**64 for r in df.select("doc_id", simhash.fingerprints(F.col("text"), 3)).collect()}
    assert got == {i: brute_fingerprint(t, 3) for i, t in enumerate(texts)}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_find_all_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    base = [rng.getrandbits(64) for _ in range(4)]
    prints = {b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(12)}
    signed = sorted(p - 2**64 if p >> 63 else p for p in prints)
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fp long"), distance)
    got = dict(connected_components(links).collect())
    want = brute_groups(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance)
    assert {p: got.get(p, p) for p in signed} == want


def test_components_of_paths_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_documents(spark, tmp_path):
    words = [f"w{i}" for i in range(400)]
    rows = [(5, " ".join(words)), (3, " ".join(words)), (9, " ".join(words).upper()), (7, "other words here"), (8, None), (2, ""), (2, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r.doc_id, r.component_id) for r in simhash.document_fingerprints(spark, str(tmp_path)).collect())
    assert got == [(2, 2), (2, 2), (3, 3), (5, 3), (7, 7), (8, 2), (9, 3)]
    kept = simhash.drop_near_duplicates(docs, "doc_id", "text")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 7]


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    texts = {c: " ".join(f"{c}{i}" for i in range(60)) for c in "abcd"}
    rows = [(1, "a"), (5, "a"), (5, "b"), (6, "b"), (6, "b"), (None, "a"), (None, "c"), (None, "c"), (5, "d"), (5, "d")]
    docs = spark.createDataFrame([(i, texts[c], c) for i, c in rows], "doc_id long, text string, digest string")
    kept = simhash.drop_near_duplicates(docs, "doc_id", "text")
    assert sorted((r.digest, r.doc_id) for r in kept.collect()) == [("a", 1), ("b", 5), ("c", None), ("d", 5)]


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0
