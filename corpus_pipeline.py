"""Turn the documents table into packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept and returns a DataFrame; all but the last return the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_documents, stored
from ledgerlens.llm.decontamination import benchmark_leaks
from ledgerlens.llm.jobs import END_OF_DOCUMENT, word_tokenizer
from ledgerlens.llm.language_id import UNKNOWN, predicted_language, train_on
from ledgerlens.llm.line_dedup import dedup_lines
from ledgerlens.llm.near_copies import near_copies
from ledgerlens.llm.packing import pack_documents
from ledgerlens.session import table_path

# A text whose likeliest language is less probable than this is in none of the known languages.
LEAST_LANGUAGE_SCORE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in one of the labelled languages."""
    found = docs.withColumn("_found", predicted_language(train_on(docs)))
    known = (F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).drop("_found")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones, and documents of which nothing is left."""
    cut = dedup_lines(docs).where(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is in ``ids``."""
    return docs.join(stored(ids, "dropped-documents"), "doc_id", "left_anti").select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return without(docs, near_copies(docs).where("component_id < doc_id").select("doc_id"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without(docs, benchmark_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark"))).select("doc_id"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of the documents into training sequences."""
    return pack_documents(docs, word_tokenizer(), END_OF_DOCUMENT)


STAGES = [
    ("language id", known_language),
    ("line dedup", without_repeated_lines),
    ("near copies", one_of_near_copies),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
