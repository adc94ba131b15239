"""Document counts against plain Python, and verdicts on planted boilerplate."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from partpulse.llm import line_quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "a", "a b", "a b c", "a a a a", "\x0ba\x0cb \n\n a ", "é#é <b>| x", "l 1\nl 1\nl 1 \n\nm"]
    texts += ["".join(rng.choice(["a ", "b ", "ab", "\n", "# ", " "]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "h", 0) for i, t in enumerate(texts)], "id long, text string, host string, words int")
    for r in line_quality.document_facts(docs, "id", "host", "text").collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain_counts(texts[r.id]), repr(texts[r.id])


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(7)
    fresh = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(n))
    menu, body = "Home  About " + fresh(60), "\n".join(fresh(20) for _ in range(4))
    rows = [(i, f"{menu.upper()}\n{fresh(90)}", "a") for i in range(20)]  # a menu on every page
    rows += [(100 + i, f"{menu}\n{fresh(30)}", "a") for i in range(5)]  # little but the menu
    rows += [(200 + i, body, "a") for i in range(40)]  # copies of one good text
    rows += [(300, f"{menu}\n{fresh(30)}", None), (301, None, "a"), (302, body, "b"), (None, body, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = line_quality.keep_good_documents(docs, "doc_id", "source", "text", max_documents=10).collect()
    assert {r.doc_id for r in kept} == {*range(20), *range(200, 240), 300, 302, None}
    for r in kept:
        full = next(t for i, t, _ in rows if i == r.doc_id)
        assert r.text == (full.split("\n")[1] if r.doc_id in range(20) else full)


def test_near_copies_are_one_document(spark):
    rng = random.Random(10)
    fresh = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(n))
    word_edited, line_edited = [[fresh(12) for _ in range(10)] for _ in range(2)]
    rows = []
    for i in range(1000):
        lines, at = list(word_edited), rng.randrange(10)
        lines[at] = f"{fresh(1)} {lines[at].split(' ', 1)[1]}"
        rows.append((i, "\n".join(lines), "a"))
        lines = list(line_edited)
        lines[rng.randrange(10)] = fresh(12)
        rows.append((1000 + i, "\n".join(lines), "b"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = line_quality.keep_good_documents(docs, "doc_id", "source", "text").collect()
    assert sorted((r.doc_id, r.text, r.source) for r in kept) == sorted(rows)


def test_long_menu_goes(spark):
    rng = random.Random(11)
    fresh = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(n))
    menu = "\n".join(fresh(2) for _ in range(20))
    own = ["\n".join(fresh(20) for _ in range(3)) for _ in range(100)]
    docs = spark.createDataFrame([(i, f"{menu}\n{t}", "a") for i, t in enumerate(own)], "doc_id long, text string, source string")
    kept = line_quality.keep_good_documents(docs, "doc_id", "source", "text").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == list(enumerate(own))


def test_ordinary_lines_of_a_large_host_stay(spark):
    rng = random.Random(12)
    fresh = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(n))
    own = [fresh(60) for _ in range(1000)]
    rows = [(i, f"{'Read more.' if i < 40 else 'All rights reserved.' if i < 100 else fresh(2)}\n{t}", "a") for i, t in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = line_quality.keep_good_documents(docs, "doc_id", "source", "text").collect()
    want = [(i, own[i] if 40 <= i < 100 else t) for i, t, _ in rows]
    assert sorted((r.doc_id, r.text) for r in kept) == want


def test_rows_that_share_an_id_are_judged_apart(spark):
    rng = random.Random(8)
    fresh = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(7)) for _ in range(n))
    notice = fresh(40)
    rows = [(i, f"{notice}\n{fresh(60)}", "a", "x") for i in range(12)]  # 40 of 100 words go
    rows += [rows[0], (1, "too short", "a", "y"), (None, rows[2][1], "a", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, removed_lines string")
    kept = line_quality.keep_good_documents(docs, "doc_id", "source", "text", max_documents=10).collect()
    want = [(i, t.split("\n")[1], x) for i, t, _, x in rows if t != "too short"]
    assert sorted(map(str, [(r.doc_id, r.text, r.removed_lines) for r in kept])) == sorted(map(str, want))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert line_quality.judge(docs, "doc_id", "source", "text").select(F.col("kept")).count() == 0
