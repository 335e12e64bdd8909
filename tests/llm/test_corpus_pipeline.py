"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from commitlens import session
from commitlens.llm import mixing


def test_copies_with_a_few_scattered_changes_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(200)]
    changed = [f"x{i}" if i in (20, 70, 120, 170) else w for i, w in enumerate(words)]
    other = [f"x{i}" if i % 30 == 20 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((words, changed, other))], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_the_mixed_order_outlives_a_table_of_many_files(spark):
    # source a runs out early, and the last files hold the longest texts, so they are read first
    rows = [(i, f"text {i} " * (1 if i < 80 else 40), "a" if i < 40 else "b") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = [r.doc_id for r in mixing.mix(docs).orderBy("mix_slot", "mix_row").collect()]
    path = session.new_run_dir(spark, "mixed")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        corpus_pipeline.mix_sources(spark, docs, "").write.parquet(path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(path)
    assert len(stored.inputFiles()) > 1
    encoded = corpus_pipeline.encode(spark, stored, "")
    assert [r.doc_id for r in encoded.orderBy("position").collect()] == expected
