"""Jobs over the corpus tables: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm import collocations, cotraining, decontamination, language, licenses, mixing, quality_rules, repeats, secrets, simhash, urls, warc
from vigilo.plans.workspace import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and a verdict for every document; the good ones among ``labels`` are the trusted set."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return quality_rules.judge(_table(spark, folder, "documents"), trusted)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of good quality of every document, by text and metadata."""
    docs = _table(spark, folder, "documents")
    return cotraining.score(docs, cotraining.fit(docs, _table(spark, folder, "labels")))


def _joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*(F.lit(kind) for kind, *_ in secrets.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, counted by kind, how many of them look live, and how many of these are reused."""
    found = secrets.scan(_table(spark, folder, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(secrets.BASE_KINDS))
    live = F.size(F.filter("spans", lambda s: ~F.array_contains(F.col("examples"), s["key"]))).cast("long")
    reused = F.size(F.filter("spans", lambda s: F.array_contains(F.col("reused"), s["key"]))).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(secrets.BASE_KINDS)),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"), live.alias("n_live"), reused.alias("n_reused"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix, as one row for each time a document is seen."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "mix_epoch", "mix_block")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """URL verdicts for all pages, which also hold for other URLs of the same article."""
    pages = _table(spark, folder, "pages")
    return urls.judge(pages, urls.canonical_links(pages).union(urls.shared_articles(pages)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, by checksum of the id, is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify(docs, language.fit_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in every document."""
    return licenses.scan(_table(spark, folder, "documents"), licenses.known_licenses(spark))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    left = repeats.remove_repeats(_table(spark, folder, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.top_collocations(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back through the capture index."""
    pages, target = _table(spark, folder, "pages"), run_dir(spark, "web_archive")
    index = warc.build_index(warc.write_archives(pages, f"{target}/archives"), f"{target}/index")
    records = warc.read_records(warc.look_up(index, pages.select("url")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
