"""Filter audits against a plain walk through all orders."""

from __future__ import annotations

import random
import re
from itertools import permutations

from partpulse.llm import filter_audit

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed(row, rows):
    doc_id, _, text = row
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in rows),
    }
    return {f for f, fails in tests.items() if fails}


def brute_audit(rows, good, toxic):
    result = {}
    facts = [(row[0], row[1] or "", failed(row, rows)) for row in rows]
    for part in {p for _, p, _ in facts}:
        docs = [(i, f) for i, p, f in facts if p == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                total[name] += len(gone)
                result[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(name in f for _, f in docs) - len(gone),
                    sum(f == {name} for _, f in docs),
                    sum(i in good for i, _ in gone),
                    sum(i in toxic for i, _ in gone),
                ]
        for (p, order, step), row in result.items():
            if p == part:
                row.append(total[order[step - 1]])
    return result


def test_every_step_of_every_order(spark, tmp_path):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))

    def text():
        words = [word() for _ in range(rng.choice([20, 99, 100, 130]))]
        if rng.random() < 0.3:
            words[len(words) // 2 :] = words[: len(words) - len(words) // 2]
        made = " ".join(words) if rng.random() < 0.7 else "\t\n".join(words).upper()
        return made + rng.choice(["", "", " é#", " 5%"])

    pool = [text() for _ in range(25)] + [None, "", " \n "]
    rows = [(i, rng.choice(["en", "de", None, ""]), rng.choice(pool)) for i in range(70)]
    # Repeated rows, a repeated id with another text, and rows without an id.
    rows += rows[:4] + [(3, "en", pool[0]), (None, "en", pool[0]), (None, "de", pool[0]), (99, "fr", "word " * 30_000)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 70, 2)] + [(4, 1, 0), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, lang string, text string, part string, good int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    found = filter_audit.filter_interactions(spark, str(tmp_path))
    got = {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in found.collect()}
    want = brute_audit(rows, {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None})
    assert got == want and len(got) == 4 * 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    tallies = filter_audit.count_failures(docs, "doc_id", "lang", "text", labels)
    assert filter_audit.audit_orders(tallies, "ABCDE", "part", "failures", "documents").count() == 0


def test_shares_of_few_filters():
    assert filter_audit.shapley_coefficients(1) == [[0, 1]]
    # Half of what a filter removes alone, half of what it adds to the other one.
    assert filter_audit.shapley_coefficients(2) == [[0, 1, -1, 1], [0, -1, 1, 1]]
