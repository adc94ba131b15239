"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of consecutive normalised words.  The
windows form a set that every task holds; documents are scanned once against it.
A candidate is looked up by its whole word sequence, so every hit is a true one.

The set is bounded: a benchmark with more than ``MAX_WORDS`` words is split into
blocks of about that size.  Documents pass through one block after the other and are
stored in between, so that no task ever holds two blocks.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partpulse.sources.shared import stored

#: Benchmark words that one task holds at a time: some hundred MB of windows.
MAX_WORDS = 1_000_000

# In UTF-8, a word is a run of digits, Latin letters and bytes from 0x80 on; A-Z count as a-z.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

HIT_TYPE = (
    T.StructType()
    .add("n_words", T.LongType())
    .add("hits", T.ArrayType(T.IntegerType()))
    .add("items", T.ArrayType(T.StringType()))
)
_ARROW_HITS = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def normalised_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class WindowSet:
    """The word windows of some benchmark items, and which items have them."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int):
        self.ids: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str]]] = {}
        for item, text in items:
            words = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in normalised_words(text)], np.int32)
            if n := min(window, len(words)):
                of_length = self.windows.setdefault(n, {})
                for i in range(len(words) - n + 1):
                    of_length.setdefault(words[i : i + n].tobytes(), set()).add(item)

    def scan(self, text: bytes | None) -> tuple[int, list[int], set[str]]:
        """Number of words, positions of the words inside a window, and the items met."""
        words = normalised_words(text)
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.int32, len(words))
        known = np.concatenate([[0], np.cumsum(ids != 0)])
        hit, items = np.zeros(len(words), bool), set()
        for n, windows in self.windows.items():
            # Only runs of n benchmark words can be a window.
            for i in np.flatnonzero(known[n:] - known[:-n] == n) if len(words) >= n else ():
                if met := windows.get(ids[i : i + n].tobytes()):
                    hit[i : i + n] = True
                    items |= met
        return len(words), np.flatnonzero(hit).tolist(), items


def _scan(text: Column, windows: Broadcast) -> Column:
    @F.arrow_udf(HIT_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        marks = [windows.value.scan(t) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array([{"n_words": n, "hits": hits, "items": sorted(met)} for n, hits, met in marks], _ARROW_HITS)

    return scan(text)


def mark_contamination(docs: DataFrame, text_column: str, benchmark: DataFrame, item_column: str, item_text: str, window: int = 10, into: str = "contamination") -> DataFrame:
    """``docs`` with a column ``into``: ``n_words``, ``hits`` (word positions), ``items`` (item ids).

    An item with fewer words than ``window`` is one window; items and documents
    without words never match.  Items that share an id count as one; items
    without an id are found too, and listed under the empty string.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")), F.encode(item_text, "UTF-8")).toDF("item", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // (6 * MAX_WORDS)
    marked = docs.drop(into)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in rows], window))
        found = _scan(F.col(text_column), windows)
        if block == 0:
            marked = marked.withColumn(into, found)
        else:
            both = marked.withColumn("_found", found)
            merged = lambda field: F.array_sort(F.array_union(F.col(into)[field], F.col("_found")[field])).alias(field)
            marked = both.withColumn(into, F.struct("_found.n_words", merged("hits"), merged("items"))).drop("_found")
        if block < n_blocks - 1:
            marked = stored(marked, "scanned-documents")
            windows.destroy()
    return marked


@F.arrow_udf(T.StringType())
def without_words(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Column function: each text without the normalised words at the given positions."""

    def cut(text: str | None, positions: list[int] | None) -> str | None:
        if not text or not positions:
            return text
        gone = set(positions)
        parts, at = [], 0
        for i, m in enumerate(_WORD.finditer(text)):
            if i in gone:
                parts.append(text[at : m.start()] if i - 1 not in gone else "")
                at = m.end()
        return "".join([*parts, text[at:]])

    return pa.array(map(cut, texts.to_pylist(), hits.to_pylist()), pa.string())


def decontaminate(docs: DataFrame, text_column: str, benchmark: DataFrame, item_column: str, item_text: str, window: int = 10, spans: bool = False) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window or, with ``spans``, without those words."""
    marked = mark_contamination(docs, text_column, benchmark, item_column, item_text, window, "_marks")
    if spans:
        marked = marked.withColumn(text_column, without_words(text_column, F.col("_marks.hits")))
    else:
        marked = marked.where(F.size("_marks.hits") == 0)
    return marked.select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages and which items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(docs, "text", spark.read.parquet(f"{folder}/benchmark.parquet"), "item_id", "text")
    found = marked.select("doc_id", "contamination.*")
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
