"""Benchmark hits against a brute-force search over all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from partpulse.llm import decontaminate


def brute(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, met = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        n = min(window, len(own))
        for i in range(len(own) - n + 1) if n else ():
            for j in range(len(words) - n + 1):
                if words[j : j + n] == own[i : i + n]:
                    hit |= set(range(j, j + n))
                    met.add(str(item))
    return len(words), len(hit), sorted(met)


@pytest.mark.parametrize("max_words", [1_000_000, 40])
def test_hits_match_brute_force(spark, tmp_path, monkeypatch, max_words):
    monkeypatch.setattr(decontaminate, "MAX_WORDS", max_words)
    rng = random.Random(3)
    line = lambda n: " ".join(rng.choice(["a", "B", "é", "c1", "d."]) for _ in range(n))
    items = [(10, line(30)), (9, line(12)), (2, "x y z"), (3, None), (4, " . "), (11, "Solo")]
    docs = [(i, line(rng.randint(0, 60))) for i in range(30)]
    docs += [(50, None), (51, ""), (52, "p " + items[0][1].upper() + " q"), (53, "X, y; z"), (54, "solo! solo"), (54, "x y"), (55, items[1][1] + "\n" + items[1][1])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(*d, "k") for d in docs], "doc_id long, text string, contamination_note string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in decontaminate.benchmark_leaks(spark, str(tmp_path)).collect())
    want = []
    for doc_id, text in docs:
        n, n_hit, met = brute(text, items)
        want.append((doc_id, n, n_hit, len(met), hashlib.sha256(",".join(met).encode()).hexdigest(), n_hit > 0))
    assert got == sorted(want)


def test_removal(spark):
    docs = spark.createDataFrame([(1, "Keep: one two, three! end", 5), (2, "clean", 6), (3, None, 7)], "id long, text string, contamination int")
    items = spark.createDataFrame([(None, "one two three")], "item long, t string")
    assert [r.id for r in decontaminate.decontaminate(docs, "text", items, "item", "t").orderBy("id").collect()] == [2, 3]
    assert decontaminate.decontaminate(docs, "text", items, "item", "t").columns == docs.columns
    cut = decontaminate.decontaminate(docs, "text", items, "item", "t", spans=True)
    assert [r.text for r in cut.orderBy("id").collect()] == ["Keep: ! end", "clean", None]
    assert decontaminate.decontaminate(docs, "text", items.limit(0), "item", "t").count() == 3
