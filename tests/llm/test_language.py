"""Language labels: held-out texts, mixed texts, and the best path against brute force."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from partpulse.llm import language

# Made-up languages: each has syllables of its own, and all share some.
SYLLABLES = {"aa": "ka ti mo ra", "bb": "sche ung ti ra", "cc": "ção nha mo ra", "ru": "ко ти мо ра"}


def sentence(rng, name, n):
    return " ".join("".join(rng.choices(SYLLABLES[name].split(), k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_and_odd_documents(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, sentence(rng, name, rng.randint(8, 60)), name) for i, name in enumerate(rng.choices(list(SYLLABLES), k=400))]
    rows += [(400, None, "aa"), (401, "", "aa"), (402, "12 -- 3", None), (403, sentence(rng, "bb", 20), None), (None, sentence(rng, "cc", 20), "aa")]
    rows += [(404, "ΑΒΓ", None), (405, (sentence(rng, "ru", 50) + "\n") * 2_000, "ru"), (406, "x" * 2_000_000, None), (0, rows[0][1], rows[0][2])]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in language.document_languages(spark, str(tmp_path)).collect()}
    assert len(got) == 408 and all(0 <= r.score <= 1 for r in got.values())
    wrong = [i for i, _, name in rows[:400] if got[i].held_out and got[i].lang_pred != name]
    assert not wrong and 50 < sum(r.held_out for r in got.values()) < 120
    assert [got[i].lang_pred for i in (400, 401, 402, 403, None, 405)] == ["und", "und", "und", "bb", "cc", "ru"]
    assert got[404].lang_pred in SYLLABLES and got[406].lang_pred in SYLLABLES


def test_spans_of_a_mixed_text(spark):
    rng = random.Random(8)
    labelled = spark.createDataFrame([(n, sentence(rng, n, 50)) for n in SYLLABLES for _ in range(20)], "lang string, text string")
    model = language.learn_languages(labelled, "lang", "text")
    parts = [sentence(rng, name, 15) for name in ("aa", "bb", "ru")]
    text = f"({parts[0]}, {parts[1]}!) 5 {parts[2]}."
    df = spark.createDataFrame([(text,), ("",), (parts[1],)], "text string")
    first, none, last = (r[0] for r in df.select(language.language_spans(df.text, model)).collect())
    assert [(text[s.start : s.end], s.language) for s in first] == list(zip(parts, ("aa", "bb", "ru")))
    assert [s.letters for s in first] == [sum(c.isalpha() for c in p) for p in parts]
    assert none == [] and [(s.start, s.end, s.language) for s in last] == [(0, len(parts[1]), "bb")]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "text"), ("aa", None)], "lang string, text string")
    model = language.learn_languages(docs, "lang", "text")
    assert model.languages == [] and model.spans(["text", ""]) == [[], []]


def test_best_path_is_the_best_of_all_paths():
    rng = np.random.default_rng(1)
    lengths = [0, 5, 1, 6, 0, 3]
    first_word = np.cumsum([0, *lengths])
    scores = rng.normal(size=(sum(lengths), 3)).astype(np.float32)
    got = language.best_path(scores, first_word, penalty=1.5)

    def value(path, rows):
        return sum(row[label] for label, row in zip(path, rows)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))

    for a, b in zip(first_word, first_word[1:]):
        best = max((value(p, scores[a:b]) for p in product(range(3), repeat=b - a)), default=0)
        assert abs(value(got[a:b].tolist(), scores[a:b]) - best) < 1e-4
