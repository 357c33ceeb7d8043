"""One runnable function per corpus operator: ``(spark, data_dir) -> DataFrame``.

Each reads the whole table it is meant for and uses the standard parameters.
Those that need a tokenizer read its file from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_pairs import encode_bytes
from ledgerlens.llm.common import read_documents
from ledgerlens.llm.decontamination import benchmark_leaks
from ledgerlens.llm.language_id import identify_languages
from ledgerlens.llm.language_model import score_documents
from ledgerlens.llm.license_scan import scan_licenses
from ledgerlens.llm.line_dedup import dedup_lines
from ledgerlens.llm.near_copies import near_copies
from ledgerlens.llm.packing import ID_BYTES, pack_documents
from ledgerlens.llm.phrases import collocations
from ledgerlens.llm.quality_rules import quality_rules
from ledgerlens.llm.repeated_passages import remove_repeated_passages
from ledgerlens.llm.transducer import token_counts
from ledgerlens.llm.whitening import whiten
from ledgerlens.session import table_path

END_OF_DOCUMENT = 2
# The split pattern that belongs to the byte-level rank files.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def word_tokenizer() -> str:
    """Content of the word-end BPE tokenizer file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def byte_ranks() -> str:
    """Content of the rank file of the byte-level tokenizer for many languages."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def repeated_lines_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines of every document, and which of them repeat an earlier line of the corpus."""
    return dedup_lines(read_documents(spark, data_dir)).select("doc_id", "n_lines", "removed")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(read_documents(spark, data_dir), word_tokenizer())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and whether it passes the quality rules."""
    return quality_rules(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_documents(spark, data_dir))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark table, with the item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return benchmark_leaks(read_documents(spark, data_dir), benchmark)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences and a checksum of its ids."""
    pieces = pack_documents(read_documents(spark, data_dir), word_tokenizer(), END_OF_DOCUMENT)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat an earlier passage, and a digest of the other words."""
    cut = remove_repeated_passages(read_documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document."""
    return score_documents(read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return scan_licenses(read_documents(spark, data_dir))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(read_documents(spark, data_dir))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the strongest 32 uncorrelated directions."""
    whitened = whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level tokens of every document, with digests of their ids and of the bytes they decode to."""
    encoded = encode_bytes(read_documents(spark, data_dir), byte_ranks(), BYTE_PATTERN)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
