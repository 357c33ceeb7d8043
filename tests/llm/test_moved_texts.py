"""Joins on documents move only the texts that have something to join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import near_copies as copies
from ledgerlens.llm.common import likely_among
from ledgerlens.llm.line_dedup import dedup_lines


@pytest.fixture()
def no_broadcast(spark):
    """Joins as on large tables: no side is small enough to be sent whole."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_every_listed_key_is_told_and_few_others(spark):
    rows = spark.range(100_000).select(F.col("id").alias("doc_id"), (F.col("id") % 7).cast("int").alias("line_no"))
    rows = rows.unionByName(spark.createDataFrame([(None, 1)], "doc_id long, line_no int"))
    listed = rows.where("doc_id % 10 = 3")
    for key in (["doc_id"], ["doc_id", "line_no"]):
        told = likely_among(rows, listed, *key).groupBy("_listed", F.expr("doc_id % 10 <=> 3").alias("is")).count()
        counts = {(r["_listed"], r["is"]): r["count"] for r in told.collect()}
        assert counts[True, True] == 10_000 and (False, True) not in counts
        assert sum(counts.values()) == 100_001 and counts.get((True, False), 0) < 500


def test_documents_without_repeated_lines_stay_where_they_are(spark, no_broadcast):
    docs = spark.range(0, 200, 1, 1).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 20, "the same line").otherwise(F.concat(F.lit("line "), "id")).alias("text")
    )
    cut = dedup_lines(docs).select("doc_id", "removed", F.spark_partition_id().alias("part")).collect()
    assert sorted(r.doc_id for r in cut if r.removed) == list(range(1, 20))
    assert len(cut) == 200 and len({r.part for r in cut if not r.removed}) == 1


def test_only_documents_with_a_possible_copy_are_joined(spark, no_broadcast, monkeypatch):
    def words(start):
        return " ".join(f"w{i}" for i in range(start, start + 50))

    docs = spark.createDataFrame([(i, words(0 if i < 3 else 100 * i)) for i in range(40)] + [(40, words(1))], "doc_id long, text string")
    told = []

    def spied(texts, listed, *key):
        told.append(likely_among(texts, listed, *key).where("_listed").count())
        return likely_among(texts, listed, *key)

    monkeypatch.setattr(copies, "likely_among", spied)
    found = {r.doc_id: r.component_id for r in copies.near_copies(docs).collect()}
    assert found == {i: 0 if i in (1, 2, 40) else i for i in range(41)}
    assert told == [2]
