"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept.  All but the last return
the columns of ``documents``:

1. quality rules reject poor documents and remove lines that a source repeats;
2. one document of each group of near-duplicates stays;
3. documents that hold benchmark passages go;
4. personal data in the texts is masked;
5. the texts are tokenised and packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.llm import decontaminate, line_quality, packing, pii, simhash
from partpulse.sources.shared import stored


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the length of its new texts and the column order of ``docs``."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _with_text(docs, line_quality.keep_good_documents(docs, "doc_id", "source", "text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, "doc_id", "text").select(*docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.decontaminate(docs, "text", benchmark, "item_id", "text")


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _with_text(docs, docs.withColumn("text", pii.mask_pii("text")))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("personal data", personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the documents in ``folder`` after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
