"""Remove word sequences that already occur earlier in the corpus.

Every window of ``window`` words is an edge of a De Bruijn graph, and a document
is a walk through it.  Long stretches of the graph have no branch, so they are
compacted and handled as one row instead of one per edge:

1. Each document is cut into short paths.  All windows of a path share an anchor,
   the word sequence with the smallest hash among those inside the window.  Equal
   windows have equal anchors, wherever they occur.
2. Joins on the anchor and the path match the repeated paths with their first
   occurrence.  Where neighbours in one document are also neighbours at their first
   occurrences, they join into one long span with one source.
3. The words at the source coordinates of each span are read again.  A span is
   removed only if its own words are the same.
4. Different paths with one anchor branch off each other.  The first of each is
   read again too, and compared window by window.

Counts and first places are formed before rows are shuffled, and are stored before
they are joined, so Spark can split a passage that a third of all documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partpulse.sources.shared import stored

#: Words in an anchor; a window must have at least as many.
ANCHOR_WORDS = 6
_BASES = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_INVERSE = np.uint64(pow(int(_BASES[1]), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base)]), dtype=np.uint64)


def document_paths(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash, first window and number of windows of each path of a text."""
    words = text.split()
    n, k = len(words), min(ANCHOR_WORDS, window)
    if n < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)
    order = hashes[: n - k + 1].copy()
    for i in range(1, k):
        order = order * _BASES[0] + hashes[i : n - k + 1 + i]
    order = (order ^ order >> np.uint64(29)) * _BASES[1]
    # The leftmost smallest anchor of each window, over spans that double.
    smallest, span, wanted = np.arange(len(order)), 1, window - k + 1
    while span < wanted:
        step = min(span, wanted - span)
        left, right = smallest[:-step], smallest[step:]
        smallest, span = np.where(order[right] < order[left], right, left), span + step
    starts = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    lengths = np.diff(starts, append=len(smallest))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * _powers(_BASES[1], n - 1), dtype=np.uint64)])
    paths = (sums[starts + lengths + window - 1] - sums[starts]) * _powers(_INVERSE, n)[starts]
    return order[smallest[starts]].view(np.int64), paths.view(np.int64), starts, lengths


def corpus_paths(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, path, id, start, length) of every path; ``docs`` has columns (id, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [document_paths(t or b"", window) for t in batch["text"].cast(pa.binary()).to_pylist()]
            ids = batch["id"].take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
            anchor, path, start, length = columns
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(path), ids, pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32))], ["anchor", "path", "id", "start", "length"])

    schema = T.StructType().add("anchor", "long").add("path", "long").add("id", docs.schema["id"].dataType).add("start", "integer").add("length", "integer")
    return docs.where("id is not null").mapInArrow(cut, schema)


def _digest(words: list[bytes]) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words))


@F.arrow_udf(T.ArrayType(T.StructType().add("words", T.BinaryType()).add("start", T.IntegerType()).add("end", T.IntegerType())))
def _digests(texts: pa.Array, ranges: pa.Array, size: pa.Array) -> pa.Array:
    """A digest of every ``size`` consecutive words in the given ranges, or of each whole range if it is 0."""
    size = size[0].as_py() if len(size) else 0
    rows = []
    for text, own in zip(texts.cast(pa.binary()), ranges.to_pylist()):
        words = text.as_py().split() if own else []
        spans = [(i, i + (size or r["end"] - r["start"])) for r in own or () for i in range(r["start"], r["end"] - size + 1 if size else r["start"] + 1)]
        rows.append([{"words": _digest(words[i:j]), "start": i, "end": j} for i, j in spans])
    return pa.array(rows, pa.list_(pa.struct([("words", pa.binary()), ("start", pa.int32()), ("end", pa.int32())])))


_RESULT = T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType()).add("text", T.StringType())


@F.arrow_udf(_RESULT)
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        words = (text or b"").split()
        kept = np.ones(len(words), bool)
        for span in own or ():
            if span["words"] is None or span["words"] == _digest(words[span["start"] : span["end"]]):
                kept[span["start"] : span["end"]] = False
        left = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
        rows.append({"n_words": len(words), "n_removed": len(words) - len(left), "text": b" ".join(left).decode()})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))


def _beside_texts(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """``docs`` with the row of ``facts`` for each id, if any.

    All joins with the texts are null-safe left joins, so Spark adds no filter to
    any and shuffles the texts once for all of them.
    """
    facts = facts.withColumnRenamed("id", "_id")
    return docs.join(facts, F.col("id").eqNullSafe(F.col("_id")), "left").drop("_id")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``stored``, without the shuffle files that led to the table: nothing reads them again."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return stored(df, name)
    finally:
        conf.set(key, before)


def compacted(copies: DataFrame, window: int) -> DataFrame:
    """(id, start, end, source, shift): ``copies`` in the same columns, with paths that continue each other as one.

    The words of a copy from ``start`` to ``end`` also stand in the document
    ``source``, ``shift`` words further on.
    """
    in_order = Window.partitionBy("id").orderBy("start", "source", "shift")
    before = F.lag(F.struct("source", "shift", "end")).over(in_order)
    continues = (before["source"] == F.col("source")) & (before["shift"] == F.col("shift")) & (before["end"] - (window - 1) == F.col("start"))
    begins = copies.withColumn("begins", F.when(continues, 0).otherwise(1))
    spans = begins.withColumn("span", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.first("source").alias("source"), F.first("shift").alias("shift")).drop("span")


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """(id, start, end, words): the passages of ``docs`` (id, text) whose windows all occur earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    ``words`` is the digest of the earlier words, which those of the passage must
    have too, or null where they have been compared already.
    """
    # Cut once for the counts and once for the join: a stored copy would take more than half the size of the input.
    paths = corpus_paths(docs, window)
    anchors = _stored(paths.groupBy("anchor").agg(F.count("*").alias("n_anchor")).where("n_anchor > 1"), "repeated-anchors")
    repeated = _stored(paths.join(anchors, "anchor").withColumn("end", F.col("start") + F.col("length") + window - 1).drop("length"), "repeated-paths")
    firsts = repeated.groupBy("anchor", "path").agg(F.min(F.struct("id", "start", "end")).alias("first"), F.first("n_anchor").alias("n_anchor"), F.count("*").alias("n"))
    firsts = _stored(firsts, "first-paths")

    copies = repeated.drop("n_anchor").join(firsts.where("n > 1"), ["anchor", "path"]).where("id != first.id or start != first.start")
    spans = compacted(copies.select("id", "start", "end", F.col("first.id").alias("source"), (F.col("first.start") - F.col("start")).alias("shift")), window)
    place = F.struct((F.col("start") + F.col("shift")).alias("start"), (F.col("end") + F.col("shift")).alias("end"))
    sources = spans.groupBy(F.col("source").alias("id")).agg(F.collect_set(place).alias("ranges"))
    sources = _beside_texts(docs, sources).select(F.col("id").alias("_id"), F.explode(_digests("text", "ranges", F.lit(0))).alias("d"))
    sources = sources.select("_id", F.struct("d.start", "d.end").alias("_place"), "d.words")
    # Null-safe too, or the texts would be filtered and shuffled once more.
    same_place = F.col("source").eqNullSafe(F.col("_id")) & place.eqNullSafe(F.col("_place"))
    whole = spans.join(sources, same_place).select("id", "start", "end", "words")

    # An anchor that occurs more often than one of its paths has other paths too.
    unsettled = firsts.where("n < n_anchor").select("first.*").groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    windows = _beside_texts(docs, unsettled).select("id", F.explode(_digests("text", "ranges", F.lit(window))).alias("w")).select("id", "w.*")
    earliest = windows.groupBy("words").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    single = windows.join(earliest, "words").where("id != first.id or start != first.start")
    return whole.union(single.select("id", "start", "end", F.lit(None).cast("binary")))


def drop_repeats(docs: DataFrame, id_column: str, text_column: str, window: int = 20) -> DataFrame:
    """(id, n_words, n_removed, text) per row of ``docs``; ``text`` has the kept words, joined by spaces.

    Null texts have no words.  Ids order the documents and should be unique: rows
    that share one are taken as one document.  Rows without an id stay whole and
    don't count as earlier occurrences.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spans = repeated_spans(texts, window).groupBy("id").agg(F.collect_list(F.struct("start", "end", "words")).alias("spans"))
    return _beside_texts(texts, spans).select(F.col("id").alias(id_column), _without_spans("text", "spans").alias("r")).select(id_column, "r.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    kept = drop_repeats(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
