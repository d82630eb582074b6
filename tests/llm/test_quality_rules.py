"""The rules against a plain count, and the score's verdicts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vigilo.llm import quality_rules

SCHEMA = "doc_id long, text string, score string, words string"


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_match_a_plain_count(spark):
    line = "one two three four five six seven eight nine ten"
    texts = [
        None, "", " \n\t ", "word", "é ü x\x0by", line, f"{line}\n{line}", f"{line}\n{line} more\n{line}\n\n \n \n",
        "a " * 50, " ".join(map(str, range(40))) + " # $ |", " ".join(map(str, range(4000))) + " 1 2 3 4 5 6 7 8 9",
        "x y " * 9 + " ".join(map(str, range(100))),
    ]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, "word", None, None), (None, "lost id", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = quality_rules.judge(docs, docs.select("doc_id").where("doc_id = 9")).collect()
    assert len(got) == len(rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == Counter(
        (i, *plain(t)) for i, t, *_ in rows
    )
    assert not any(r.kept and r.base_failed for r in got)


def test_text_unlike_the_trusted_set_is_dropped(spark):
    good = [(i, " ".join(f"word{(i * 7 + j * j) % 50}" for j in range(50)), "", "") for i in range(40)]
    bad = [(100 + i, " ".join(f"WORD{(i * 7 + j * j) % 50}!!" for j in range(50)), "", "") for i in range(10)]
    docs = spark.createDataFrame(good + bad, SCHEMA)
    trusted = docs.select("doc_id").where("doc_id < 20")
    kept = {r.doc_id for r in quality_rules.judge(docs, trusted).where("kept").collect()}
    assert kept == set(range(40))


def test_empty_table_and_no_trusted_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality_rules.judge(none, none.select("doc_id")).count() == 0
    docs = spark.createDataFrame([(1, " ".join(map(str, range(30))), "", "")], SCHEMA)
    assert quality_rules.judge(docs, none.select("doc_id")).first().kept


def test_every_trusted_document_counts(spark):
    # 24,000 trusted texts of one word, and as many others: each text adds its word to one bucket.
    docs = spark.range(48_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 24_000, "good").otherwise("other").alias("text"))
    weights, _ = quality_rules.fit_ratio(docs, docs.where("doc_id < 24000"))
    ratios = spark.range(1).select(weights.alias("w")).first().w
    evidence = quality_rules.EVIDENCE
    assert max(ratios) == round(math.log((24_000 + evidence) / (12_000 + evidence)), 4)
    assert min(ratios) == round(math.log(evidence / (12_000 + evidence)), 4)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_good_documents_outside_the_trusted_set_are_kept(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    trusted = labels.where("quality = 1 AND doc_id % 2 = 0")
    judged = quality_rules.judge(docs, trusted).where("NOT base_failed").join(labels, "doc_id")
    shares = {(r.quality, r.odd): r.kept for r in judged.groupBy("quality", (F.col("doc_id") % 2 == 1).alias("odd")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1, True] > 0.95 and shares[1, False] > 0.95
    assert shares[0, True] < 0.5 and shares[0, False] < 0.5, shares
