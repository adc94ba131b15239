"""Find personal data: patterns propose, checksums confirm, context adjusts the score.

Regular expressions propose spans of a text.  A card number must pass the Luhn
check and a bank account number the mod-97 check, or the span is dropped.  Words
near a span then raise or lower its score: a national number or a local phone
number looks like any other number, so it is reported only beside a word such as
"ssn" or "phone".

A null or empty text has no spans.  Work per text is linear in its length, for
long runs of digits or letters too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans are listed; the first four need no context.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone")
BASE_KINDS = KINDS[:4]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats, and no start inside a run of digits, keep long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_GROUP_END = re.compile(r"(?<=[A-Z0-9])(?= |$)")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")

#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 40
#: A span needs this score; the patterns alone give the scores in ``_START``.
MIN_SCORE = 0.5
_START = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3, "local_phone": 0.3}
_RAISES = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|credit|debit|payment)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|telephone|call|mobile|fax)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|transfer)\b"),
    "ssn": re.compile(r"(?i)\b(?:ssn|social security)\b"),
    "local_phone": re.compile(r"(?i)\b(?:phone|tel|telephone|call|mobile|fax)\b"),
}
_LOWERS = re.compile(r"(?i)\b(?:version|order|invoice|isbn|serial)\b")

SPAN_TYPE = T.ArrayType(
    T.StructType()
    .add("kind", T.StringType())
    .add("start", T.IntegerType())
    .add("end", T.IntegerType())
    .add("score", T.DoubleType())
)
_ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)


def luhn_ok(digits: str) -> bool:
    """Whether a string of digits passes the Luhn check."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def mod97_ok(account: str) -> bool:
    """Whether an international bank account number passes the mod-97 check."""
    compact = account.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` ends the local part before it, so its neighbourhood decides alone."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Words after a number may look like its last groups, so it may end at any group."""
    at = 0
    while m := _IBAN.search(text, at):
        ends = [e.start() for e in _GROUP_END.finditer(m[0])]
        end = next((e for e in reversed(ends) if mod97_ok(m[0][:e])), None)
        # Another number may start among the groups that this one doesn't use.
        at = m.start() + (end or ends[0])
        if end:
            yield m.start(), at


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that pass their kind's own checks, before context is weighed."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 13 <= len(digits := _digits(m[0])) <= 19 and luhn_ok(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for kind, pattern in (("ssn", _SSN), ("local_phone", _LOCAL_PHONE)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of the personal data in one text, by kind and start.

    Positions count code points; the end is exclusive.  The four base kinds are
    kept whatever their context, which then only moves their score.
    """
    found = []
    for kind, start, end in _proposed(text or ""):
        near = f"{text[max(0, start - CONTEXT_CHARS) : start]} | {text[end : end + CONTEXT_CHARS]}"
        score = _START[kind] + 0.3 * bool(_RAISES[kind].search(near)) - 0.2 * bool(_LOWERS.search(near))
        if kind in BASE_KINDS or score >= MIN_SCORE:
            found.append((kind, start, end, round(min(score, 1.0), 2)))
    return found


def _masked(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """``text`` with each span replaced by its kind; of overlapping spans the longer one counts."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


@F.arrow_udf(SPAN_TYPE)
def pii_spans(texts: pa.Array) -> pa.Array:
    """Column function: the spans of personal data in each text; none for a null text."""
    names = ("kind", "start", "end", "score")
    return pa.array([[dict(zip(names, s)) for s in find_spans(t)] for t in texts.to_pylist()], _ARROW_SPANS)


@F.arrow_udf(T.StringType())
def mask_pii(texts: pa.Array) -> pa.Array:
    """Column function: each text with its personal data replaced by ``[KIND]``; null stays null."""
    return pa.array([t if not t else _masked(t, find_spans(t)) for t in texts.to_pylist()], pa.string())


def span_list(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """The spans of ``kinds`` as ``kind:start:end``, joined by commas."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the base spans, all spans."""
    found = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", pii_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(span_list(F.col("found"), BASE_KINDS), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )
