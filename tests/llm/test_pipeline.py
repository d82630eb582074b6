"""The pipeline as a whole, on the smallest tables, on odd ones and on hardly any rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the stages use for columns of their own.
CLASHING = ["words", "score", "label", "spans", "fingerprint", "component_id", "item_id", "trusted_id", "quality", "kept", "key", "n", "h1", "id"]


def write_tables(spark, folder, docs):
    """A corpus of ``docs`` with the usual labels and benchmark items."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns, name
    left = docs.count()
    mixed = corpus_pipeline.run(spark, folder)
    assert 0 < left < spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    assert mixed.where("mix_epoch = 0").count() == left
    assert mixed.where(r"text rlike 'AKIA[A-Z0-9]{16}|password=[0-9a-f]{6}'").count() == 0


def test_empty_table(spark, scratch_dir):
    folder = write_tables(spark, f"{scratch_dir}/empty", documents(spark).limit(0))
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.count() == 0
    assert set(documents(spark).columns) <= set(mixed.columns)


@pytest.mark.parametrize("column", ["doc_id", "source", "lang", "n_chars", "text"])
def test_a_column_of_nulls(spark, column):
    docs = documents(spark)
    odd = docs.withColumn(column, F.lit(None).cast(docs.schema[column].dataType))
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, odd, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
        assert left.where(F.col(column).isNotNull()).count() == 0 or column == "n_chars", name
        assert left.count() <= odd.count() or name == "source mixing", name


def test_repeated_rows_long_texts_and_clashing_columns(spark, scratch_dir):
    docs = documents(spark)
    long = docs.limit(1).withColumn("doc_id", F.lit(-1).cast(docs.schema["doc_id"].dataType)).withColumn(
        "text", F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(300_000)), lambda i: F.concat(F.lit("w"), i)))
    )
    rows = docs.union(docs).union(long)
    odd = rows.select("*", *(F.lit(name).alias(name) for name in CLASHING if name not in docs.columns))
    folder = write_tables(spark, f"{scratch_dir}/odd", odd)
    mixed = corpus_pipeline.run(spark, folder).where("mix_epoch = 0")
    usual = corpus_pipeline.run(spark, write_tables(spark, f"{scratch_dir}/usual", docs)).where("mix_epoch = 0")
    assert set(odd.columns) <= set(mixed.columns)
    assert all(r[name] == name for r in mixed.limit(20).collect() for name in CLASHING if name not in docs.columns)
    ids = [r.doc_id for r in mixed.collect()]
    assert len(ids) == len(set(ids))
    assert len(set(ids) ^ {r.doc_id for r in usual.collect()} - {-1}) <= 0.05 * len(ids)
