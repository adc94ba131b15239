"""Personal-data spans against a plain reading of the base patterns, and odd texts."""

from __future__ import annotations

import hashlib
import random
import re

from partpulse.llm import pii

# The base patterns as a reader would write them, without any care for speed.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and pii.luhn_ok(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]()
            if ok:
                out.append((kind, *m.span()))
    return out


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(1)
    pieces = ["a.b", "@", "x-y", ".", "..", "1", "42", "255", "256", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (988) 555-2485", " ", "é", "+", "-", "(", "@@", "\n", "01"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        got = [s[:3] for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS]
        assert got == plain_spans(text), text


def test_checksums_and_context():
    # Numbers made up for the test; the account number is a published example.
    kinds = lambda text: [s[0] for s in pii.find_spans(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 now") == ["iban"]
    assert kinds("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert kinds("his ssn is 123-45-6789") == ["ssn"]
    assert kinds("part 123-45-6789") == []
    assert kinds("call (555) 123-4567") == ["local_phone"]
    assert kinds("row (555) 123-4567") == []


def test_account_numbers_before_other_words():
    # Published example numbers in made-up sentences.
    belgian, austrian = "BE68 5390 0754 7034", "AT611904300234573201"
    for number in (belgian, belgian.replace(" ", ""), austrian):
        for after in ("", ", BIC", " BIC GKCCBEBB", " EUR 500", " 12", " BANK 2024 OK", f" {austrian}"):
            text = f"IBAN {number}{after}"
            spans = [text[s[1] : s[2]] for s in pii.find_spans(text) if s[0] == "iban"]
            assert spans == [number, *[austrian] * (austrian in after)], text


def test_long_runs_stay_fast():
    for text in ("1" * 300_000, "a" * 300_000, "1." * 150_000, "+1" * 150_000, "a@" * 150_000, "AB12 " * 60_000, "AB12" * 75_000):
        pii.find_spans(text)


def test_documents_with_odd_rows(spark, tmp_path):
    rows = [(1, "write to a.b@mail.example.com or 10.0.0.1"), (2, None), (3, ""), (1, "é +1 (988) 555-2485")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.spans): r for r in pii.personal_data(spark, str(tmp_path)).collect()}
    assert set(got) == {(1, "email:9:29,ip:33:41"), (2, ""), (3, ""), (1, "phone:2:19")}
    assert got[2, ""].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[1, "phone:2:19"].n_phone == 1 and got[1, "phone:2:19"].n_email == 0


def test_masking(spark):
    df = spark.createDataFrame([("to a@b.co now",), (None,), ("",), ("clean",)], "text string")
    assert [r[0] for r in df.select(pii.mask_pii("text")).collect()] == ["to [EMAIL] now", None, "", "clean"]


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(pii.pii_spans("text")).count() == 0
