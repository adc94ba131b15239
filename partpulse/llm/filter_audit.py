"""How document filters interact: what each one removes, in every order, and its fair share.

A document that fails several filters is removed by whichever of them comes first.
Per part of the corpus, the documents are counted by the set of filters that they
fail.  These counts give the number of documents that each coalition of filters
removes, and differences between coalitions give every step of every order.

A filter's fair share is its Shapley value.  It is the least-squares fit of a sum over
filters to the coalitions' removals, weighted by the Shapley kernel, in which all shares
add up to what all filters remove.  The normal equations are solved in rationals, so
the shares are exact.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partpulse.llm.line_quality import split_words

#: The filters of ``document_failures`` in the order of their bits; the last one needs the whole table.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")


def shapley_coefficients(n_filters: int) -> list[list[int]]:
    """Row ``i`` gives filter ``i``'s Shapley value, times ``n_filters!``, as a sum over coalitions.

    A coalition is a bit set; its coefficient belongs to the number of documents
    that it removes.
    """
    n, everyone = n_filters, (1 << n_filters) - 1
    member = [[s >> i & 1 for i in range(n)] for s in range(everyone + 1)]
    sizes = [sum(m) for m in member]
    kernel = [Fraction(n - 1, comb(n, k) * k * (n - k)) if 0 < k < n else Fraction(0) for k in sizes]
    # Unknowns: the shares and the multiplier of "all shares add up to all removals".
    # The right-hand sides, one per coalition, follow in the same row.
    system = [
        [sum(w * m[i] * m[j] for w, m in zip(kernel, member)) for j in range(n)] + [Fraction(1)] + [w * m[i] for w, m in zip(kernel, member)]
        for i in range(n)
    ]
    system.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(s == everyone) for s in range(everyone + 1)])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if system[r][i])
        system[i], system[pivot] = system[pivot], system[i]
        system[i] = [x / system[i][i] for x in system[i]]
        for r in range(n + 1):
            if r != i and (factor := system[r][i]):
                system[r] = [x - factor * y for x, y in zip(system[r], system[i])]
    return [[int(x * factorial(n)) for x in row[n + 1 :]] for row in system[:n]]


def audit_orders(tallies: DataFrame, filters: str, parts: str, failures: str, documents: str, **losses: str) -> DataFrame:
    """One row per part, order of the filters and step.

    ``tallies`` counts documents by ``parts`` and ``failures``, a bit set of the failed
    filters in the order of ``filters``, which names each by one letter.  ``documents``
    is the column with the number of documents.  Each of ``losses`` names a result
    column and the column with the number of documents whose loss it reports.

    ``kept`` documents are left after the step, which ``removed`` some.  ``redundant``
    ones fail its filter but were removed before, ``unique_fails`` fail no other one.
    ``shapley`` is the filter's removals summed over all orders.
    """
    n, everyone = len(filters), (1 << len(filters)) - 1
    counts = {"removed": documents, **losses}
    # At most one row per set of failed filters is gathered here.
    sums = tallies.groupBy(parts, F.col(failures).alias("_failed")).agg(*[F.sum(c).cast("long").alias(f"_{name}") for name, c in counts.items()])
    coalitions = sums.groupBy(parts).agg(F.collect_list(F.struct("_failed", *[f"_{name}" for name in counts])).alias("_sums"))
    removals = "transform(sequence(0, {0}), s -> aggregate(_sums, 0L, (all, t) -> all + if(t._failed & s != 0, t._{1}, 0L))) as _{1}"
    coalitions = coalitions.select(
        parts, F.expr("aggregate(_sums, 0L, (all, t) -> all + t._removed) as _total"), *[F.expr(removals.format(everyone, name)) for name in counts]
    )
    coefficients = F.from_json(F.lit(json.dumps(shapley_coefficients(n))), "array<array<bigint>>")
    steps = (
        coalitions.withColumn("_coefficients", coefficients)
        .withColumn("_shares", F.expr("transform(_coefficients, row -> aggregate(zip_with(row, _removed, (c, v) -> c * v), 0L, (all, x) -> all + x))"))
        .withColumn("filter_order", F.explode(F.split(F.lit(" ".join("".join(p) for p in permutations(filters))), " ")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    )
    bits = " + ".join(f"if(instr(filter_order, '{f}') {{0}} step, {1 << i}, 0)" for i, f in enumerate(filters))
    steps = steps.withColumns({"_before": F.expr(bits.format("<")), "_after": F.expr(bits.format("<="))})
    steps = steps.withColumn("_own", F.col("_after") - F.col("_before"))
    removed = {name: F.expr(f"_{name}[_after] - _{name}[_before]") for name in counts}
    return steps.select(
        parts,
        "filter_order",
        "step",
        F.expr("_total - _removed[_after]").alias("kept"),
        removed["removed"].alias("removed"),
        F.expr("_removed[_own] - (_removed[_after] - _removed[_before])").alias("redundant"),
        F.expr(f"_removed[{everyone}] - _removed[{everyone} - _own]").alias("unique_fails"),
        *[removed[name].alias(name) for name in losses],
        F.expr(f"_shares[instr('{filters}', substring(filter_order, step, 1)) - 1]").alias("shapley"),
    )


def document_failures(text: Column) -> Column:
    """Bit set of the filters A to D that a text fails; a null text is an empty one.

    A: fewer than 100 words.  B: under 80 % of the words are distinct.  C: over 10 % of
    the characters are capitals from A to Z.  D: there is one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    return F.element_at(F.transform(F.array(F.struct(text.alias("text"), split_words(text).alias("words"))), _failed), 1)


def _failed(doc: Column) -> Column:
    text, words = doc["text"], doc["words"]
    failed = [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(f, F.lit(1 << i)).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def count_failures(docs: DataFrame, id_column: str, part_column: str, text_column: str, labels: DataFrame) -> DataFrame:
    """(part, failures, documents, good, toxic): documents by part and failed filters.

    Filter E fails a document whose text a document with a smaller id has too, in any
    part.  Rows that share id and text are equal in this; a row without an id
    neither fails E nor makes another one fail.  ``labels`` has (id, good, toxic);
    of several labels of one id, the true ones count.  A null part is the empty string.
    """
    texts = F.coalesce(text_column, F.lit(""))
    facts = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(part_column, F.lit("")).alias("part"),
        document_failures(F.col(text_column)).alias("failures"),
        F.unhex(F.sha2(texts, 256)).alias("digest"),
    )
    marks = labels.toDF("id", "good", "toxic").groupBy("id").agg(*[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("good", "toxic")])
    known = facts.join(marks, "id", "left").fillna(False, ["good", "toxic"])
    kinds = ["digest", "part", "failures", "good", "toxic"]
    # A text may have any number of copies, so they are counted and never gathered.
    of_ids = known.groupBy("id", *kinds).agg(F.count("*").alias("n"))
    copies = of_ids.groupBy(*kinds).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.isnull("id"), F.col("n"))), F.lit(0)).alias("no_id"),
        F.min(F.when(F.isnotnull("id"), F.struct("id", "n"))).alias("first"),
    )
    smallest = F.min("first.id").over(Window.partitionBy("digest"))
    original = F.col("no_id") + F.when(F.col("first.id") == smallest, F.col("first.n")).otherwise(0)
    split = copies.withColumn("original", original).groupBy("part", "failures", "good", "toxic").agg(F.sum("original").alias("original"), F.sum("n").alias("n"))
    groups = F.array(
        F.struct(F.col("failures").alias("failures"), F.col("original").alias("documents")),
        F.struct(F.col("failures").bitwiseOR(F.lit(REPEATED)).alias("failures"), (F.col("n") - F.col("original")).alias("documents")),
    )
    return split.select("part", "good", "toxic", F.inline(groups)).groupBy("part", "failures").agg(
        F.sum("documents").alias("documents"),
        *[F.sum(F.when(F.col(c), F.col("documents")).otherwise(0)).alias(c) for c in ("good", "toxic")],
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every step of every order of the five filters, per language."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality") == 1, F.col("toxic") == 1)
    tallies = count_failures(docs, "doc_id", "lang", "text", labels)
    return audit_orders(tallies, FILTERS, "part", "failures", "documents", good_lost="good", toxic_lost="toxic")
