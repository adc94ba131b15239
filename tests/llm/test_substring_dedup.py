"""Removed repeats against a brute-force search over all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from partpulse.llm import substring_dedup


def brute(docs, window):
    """Kept words of each document, by id."""
    seen, kept = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone |= set(range(i, i + window))
            seen.add(key)
        kept[doc_id] = len(words), [w for i, w in enumerate(words) if i not in gone]
    return kept


def made_documents(rng, n):
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnop") + rng.choice("éxyz")
    passages = [[word() for _ in range(rng.randint(15, 80))] for _ in range(8)]
    docs = []
    for i in range(n):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [word() for _ in range(rng.randint(0, 30))]
            passage = rng.choice(passages)
            a = rng.randint(0, len(passage))
            words += passage[a : a + rng.randint(0, 80)]
        docs.append((rng.randint(-(10**12), 10**12), "\n ".join(words)))
    return docs


@pytest.mark.parametrize("window", [20, 7, 3])
def test_matches_brute_force(spark, window):
    docs = made_documents(random.Random(window), 60)
    docs += [(1, None), (2, ""), (3, "a " * 100), (4, "a b " * 60), (5, "a b c " * 9), (6, docs[0][1]), (7, docs[0][1])]
    df = spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, start string")
    got = {r.doc_id: (r.n_words, r.text.split()) for r in substring_dedup.drop_repeats(df, "doc_id", "text", window).collect()}
    assert got == brute(docs, window)


def test_query_and_missing_ids(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(50))
    spark.createDataFrame([(5, text), (4, text), (None, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = {tuple(r) for r in substring_dedup.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert got == {(4, 50, 0, digest(text)), (5, 50, 50, digest("")), (None, 50, 0, digest(text))}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.drop_repeats(empty, "doc_id", "text").count() == 0


def test_paths_that_continue_each_other_are_one_span(spark):
    copies = [
        (7, 0, 25, 1, 100), (7, 6, 30, 1, 100), (7, 11, 40, 1, 100),  # one walk, in three paths
        (7, 21, 45, 2, 100),  # goes on in another document
        (7, 26, 50, 2, 90),  # and from there at another place
        (8, 0, 25, 1, 100), (8, 7, 30, 1, 100),  # a window between them is missing
    ]
    df = spark.createDataFrame(copies, "id long, start int, end int, source long, shift int")
    got = sorted(tuple(r) for r in substring_dedup.compacted(df, 20).collect())
    assert got == [(7, 0, 40, 1, 100), (7, 21, 45, 2, 100), (7, 26, 50, 2, 90), (8, 0, 25, 1, 100), (8, 7, 30, 1, 100)]


def test_a_long_copy_is_one_span_and_other_words_stay(spark):
    passage = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, "x y z " + passage), (2, passage + " end")], "id long, text string")
    spans = substring_dedup.repeated_spans(docs, 20).where("words is not null").collect()
    # Paths at the edges also hold other words, so their windows are compared one by one.
    assert len(spans) == 1 and spans[0].id == 2 and spans[0].start < 20 and spans[0].end > 180
    wrong = docs.selectExpr("text", "array(named_struct('start', 0, 'end', 30, 'words', unhex('00'))) as spans")
    assert [r.r.n_removed for r in wrong.select(substring_dedup._without_spans("text", "spans").alias("r")).collect()] == [0, 0]
