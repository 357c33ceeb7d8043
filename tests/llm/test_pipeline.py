"""The whole corpus pipeline on a small table with a few documents made up for this test."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_copies_and_benchmark_items_go_and_clean_documents_stay(spark, small_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    benchmark = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet"))
    pick = random.Random(10)
    known = " ".join(r.text for r in docs.where("lang = 'en' AND text IS NOT NULL").orderBy("doc_id").limit(40).collect())

    def prose():
        return pick.choices(known.split(), k=300)

    clean, other, around = prose(), prose(), prose()
    near = [*clean[:150], "changed", *clean[151:]]
    item = benchmark.where("text IS NOT NULL").orderBy("item_id").first().text
    texts = {
        1_000_001: " ".join(clean),
        1_000_002: " ".join(clean),
        1_000_003: " ".join(near),
        1_000_004: " ".join([*around[:150], item, *around[150:]]),
        1_000_005: " ".join(other),
    }
    made = spark.createDataFrame([(i, t, None, "made", len(t)) for i, t in texts.items()], docs.schema)
    docs.unionByName(made).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept & set(texts) == {1_000_001, 1_000_005}
