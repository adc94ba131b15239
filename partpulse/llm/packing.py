"""Pack tokenised documents into as few training sequences as possible.

Best fit, in bulk: documents are range-sorted by length and numbered in that
order.  Placement then runs in rounds from the longest documents to the
shortest.  In each round, a sweep over the open sequences sends the documents to
the successor of their length among the gaps, the smallest gap that holds them;
where several documents want a gap, their rank decides; the gaps shrink, and the
next round begins.  New sequences open when no gap is left that fits.

Documents of one length are interchangeable, and so are sequences with equal
histories.  A round therefore moves whole runs of them at once.  The number of
runs depends on the sequence length, not on the number of documents, so the
rounds need no shuffle; numbering the documents and looking up their places are
distributed.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partpulse.llm.tokens import WordTokenizer
from partpulse.sources.shared import stored

SEQUENCE_TOKENS = 2048


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for runs of equally long pieces: (length, pieces, sequence, pieces per sequence, offset).

    ``counts`` has the number of pieces by length.  A run fills sequences from
    ``sequence`` on, each with so many pieces from ``offset`` on.  Runs of one
    length follow one another in the order of the result.
    """
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences), sorted
    places, opened = [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                each = capacity // length
                gap, first, n = capacity, opened, -(-left // each)
                opened += n
            else:
                gap, first, n = gaps.pop(at)
                each = gap // length
            each = min(each, left)
            full = min(n, left // each)
            places.append((length, full * each, first, each, capacity - gap))
            left -= full * each
            if gap > each * length:
                insort(gaps, (gap - each * length, first, full))
            if n > full:
                insort(gaps, (gap, first + full, n - full))
    return places


def token_pieces(docs: DataFrame, id_column: str, text_column: str, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(id, piece, start, length, ids) per piece of every document.

    A document is its text's tokens and a final token 0, so null and empty texts
    have one token.  Only documents longer than ``capacity`` are cut.  ``ids``
    holds the piece's token ids as little-endian unsigned 32-bit numbers.
    """
    piece = T.StructType().add("piece", T.IntegerType()).add("start", T.LongType()).add("length", T.LongType()).add("ids", T.BinaryType()).add("ids_crc32", T.LongType())
    arrow = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("ids_crc32", pa.int64())]))

    @F.arrow_udf(T.ArrayType(piece))
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer.shared(tokenizer_file)
        for texts in batches:
            rows = []
            for text in texts.to_pylist():
                ids = tokenizer.encode(text or "") + bytes(4)
                cuts = [(i, ids[4 * i : 4 * (i + capacity)]) for i in range(0, len(ids) // 4, capacity)]
                rows.append([{"piece": k, "start": i, "length": len(part) // 4, "ids": part, "ids_crc32": zlib.crc32(part)} for k, (i, part) in enumerate(cuts)])
            yield pa.array(rows, arrow)

    return docs.select(F.col(id_column).alias("id"), F.explode(pieces(text_column)).alias("p")).select("id", "p.*")


def _by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` numbered from 0 in descending order of length."""
    ranked = stored(
        pieces.repartitionByRange(F.desc("length"), F.xxhash64("id", "piece")).sortWithinPartitions(F.desc("length")).select("*", F.monotonically_increasing_id().alias("place")),
        "packing",
    )
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = ranked.groupBy(part.alias("part")).count()
    before = F.coalesce(F.expr("sum(count) over (order by part rows between unbounded preceding and 1 preceding)"), F.lit(0))
    starts = sizes.select("part", before.alias("before"))
    return ranked.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", F.col("before") + row).drop("part", "before", "place")


def _places(rank: Column, runs: list[tuple[int, int, int, int, int]]) -> Column:
    """The sequence and the offset of the piece with each rank."""
    length, pieces, sequence, each, offset = np.array(runs or [(1, 1, 0, 1, 0)], np.int64).T
    starts = np.concatenate([[0], np.cumsum(pieces)[:-1]])

    @F.arrow_udf(T.StructType().add("sequence_id", T.LongType()).add("offset", T.LongType()))
    def look_up(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy(zero_copy_only=False)
        run = np.searchsorted(starts, rank, "right") - 1
        nth = rank - starts[run]
        found = sequence[run] + nth // each[run], offset[run] + nth % each[run] * length[run]
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    return look_up(rank)


def pack(docs: DataFrame, id_column: str, text_column: str, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """The pieces of ``token_pieces`` with the sequence and the offset where each belongs.

    With ``keep_ids`` the token ids stay too, for ``sequences``.  Rows of ``docs``
    that repeat, or that have no id, are packed like any other.
    """
    pieces = token_pieces(docs, id_column, text_column, tokenizer_file, capacity)
    ranked = _by_length(stored(pieces if keep_ids else pieces.drop("ids"), "pieces"))
    # One count for each length: at most ``capacity`` rows, whatever the corpus.
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    placed = ranked.withColumn("to", _places(F.col("rank"), best_fit(counts, capacity)))
    return placed.select("*", "to.*").drop("to", "rank").withColumnRenamed("id", id_column)


def sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of every sequence, from ``pack`` with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document goes in sequences of 2,048 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text", tokenizer_file)
