"""From raw documents to a training mix.

Documents of low quality, near-duplicates and leaked benchmark passages go,
credentials are masked, and the rest is mixed from its sources. Each stage
works on the written result of the one before.

An empty table gives an empty mix. Any column may be null or hold very long
texts; of repeated rows one stays, and further columns pass through unchanged,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm import cotraining, decontamination, mixing, secrets, simhash
from vigilo.llm.text import staged


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return cotraining.keep_good(docs, cotraining.fit(docs, labels))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs, shingle_words=3, max_bits=2)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked and ``n_chars`` brought up to date."""
    kind = docs.schema["n_chars"].dataType
    return secrets.redact(docs).withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated by source to the target weights."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scan", masked_documents),
    ("source mixing", mixed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
