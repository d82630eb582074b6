"""Quality rules: repetition and length rules, then likeness to a trusted target set.

Likeness is a log-likelihood ratio of hashed n-grams. Words and word pairs are
hashed to a fixed number of buckets, and two multinomials are fitted over
them: one on trusted documents, one on the whole corpus. A document's score is
its mean log ratio per n-gram, so length does not matter, and every document
is judged against the same threshold. Nearly all trusted documents reach it when
each is scored by what the others say.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.llm.text import words

#: Buckets of the hashed n-grams; the fitted weights are one array of this length.
BUCKETS = 1 << 14
#: N-grams that are added to the actual and to the expected count of each bucket, so that a
#: bucket with little evidence says little.
EVIDENCE = 20
#: Groups of trusted documents; each group is scored by the ratios of the others to find the lowest score that is kept.
FOLDS = 4
#: Share of them that may be lost, and how far below the others' scores one may still lie.
DROPPED_PERCENT = 1
MARGIN = 0.01
#: The lowest score that is kept if there are fewer than ``LEAST_TRUSTED`` trusted documents of ``MIN_WORDS`` words.
LEAST_TRUSTED = 50
MIN_SCORE = -0.08
#: Words of a window that counts as repeated.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"


def _pairs(hashes: Column, step: int) -> Column:
    """Each hash combined with the one ``step`` places on; the last ``step`` combine with null."""
    ahead = F.slice(hashes, F.lit(step + 1), F.greatest(F.size(hashes), F.lit(1)))
    return F.zip_with(hashes, ahead, lambda a, b: F.xxhash64(a, b))


def _head(values: Column, dropped: int) -> Column:
    return F.slice(values, F.lit(1), F.greatest(F.size(values) - dropped, F.lit(0)))


def hashed_words(docs: DataFrame, *kept: Column) -> DataFrame:
    """``kept`` columns with ``words``, and hashes of each word (``h1``) and word pair (``h2``)."""
    split = docs.select(*kept, words(docs["text"]).alias("words"))
    single = split.withColumn("h1", F.transform("words", lambda w: F.xxhash64(w)))
    return single.withColumn("h2", _pairs(F.col("h1"), 1))


def _bucket(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(BUCKETS)).cast("int")


def _grams(h1: Column, h2: Column) -> Column:
    """The hashes of all words and of all complete word pairs."""
    return F.concat(h1, _head(h2, 1))


def _log_ratios(target: list[int], corpus: list[int]) -> list[float]:
    share = sum(target) / max(sum(corpus), 1)
    return [round(math.log((t + EVIDENCE) / (c * share + EVIDENCE)), 4) for t, c in zip(target, corpus, strict=True)]


def fit_ratio(docs: DataFrame, trusted_ids: DataFrame) -> tuple[Column, float]:
    """The log ratio of target to corpus probability of every bucket, as one constant array, and the score to reach.

    Counts cover every document, and all of ``trusted_ids`` (``doc_id``) define
    the target. For the score to reach, each trusted document is scored by
    ratios without its own group, so good documents outside the trusted set
    reach it too; all but the lowest ``DROPPED_PERCENT`` percent do. With no
    trusted document all ratios are 0. The trusted ids are broadcast, so that
    no text has to move.
    """
    trusted = trusted_ids.select(F.col("doc_id").alias("trusted_id")).where("trusted_id IS NOT NULL").distinct()
    trusted = trusted.withColumn("fold", F.pmod(F.xxhash64("trusted_id", F.lit(1)), F.lit(FOLDS)).cast("int"))
    texts = docs.select("doc_id", "text")
    known = texts.join(F.broadcast(trusted), F.col("doc_id") == F.col("trusted_id"), "left")
    grams = hashed_words(known, known["fold"]).select("fold", F.explode(_grams(F.col("h1"), F.col("h2"))).alias("hash"))
    in_folds = [F.count_if(F.col("fold") == fold) for fold in range(FOLDS)]
    corpus, folds = [0] * BUCKETS, [[0] * BUCKETS for _ in range(FOLDS)]
    for bucket, n, *by_fold in grams.groupBy(_bucket(F.col("hash"))).agg(F.count("*"), *in_folds).collect():
        corpus[bucket] = n
        for fold, count in zip(folds, by_fold, strict=True):
            fold[bucket] = count
    target = [sum(counts) for counts in zip(*folds, strict=True)]
    weights = F.from_json(F.lit(json.dumps(_log_ratios(target, corpus))), "array<double>")

    others = [_log_ratios([t - own for t, own in zip(target, fold, strict=True)], corpus) for fold in folds]
    by_others = F.get(F.from_json(F.lit(json.dumps(others)), "array<array<double>>"), F.col("fold"))
    inside = texts.join(F.broadcast(trusted), F.col("doc_id") == F.col("trusted_id"))
    unseen = hashed_words(inside, inside["fold"]).where(F.size("words") >= MIN_WORDS)
    low = F.percentile(_score(by_others, F.col("h1"), F.col("h2")), F.lit(DROPPED_PERCENT / 100)).alias("low")
    found = unseen.agg(F.count("*").alias("n"), low).first()
    return weights, min(found.low, 0.0) - MARGIN if found.n >= LEAST_TRUSTED else MIN_SCORE


def _score(weights: Column, h1: Column, h2: Column) -> Column:
    """The mean log ratio of a text's n-grams, 0 for a text without words."""
    total = F.aggregate(_grams(h1, h2), F.lit(0.0), lambda total, gram: total + F.get(weights, _bucket(gram)))
    return F.round(total / F.greatest(2 * F.size(h1) - 1, F.lit(1)), 6)


def _with_repeated_words(bodies: DataFrame) -> DataFrame:
    """``n_repeat_words``, the words in windows that occur twice or more, in place of ``windows``, the hash of each.

    Each step is a column of its own, since an expression is computed again wherever it is used.
    """
    rest = [name for name in bodies.columns if name != "windows"]
    numbered = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    unique = F.size(F.array_distinct("windows")) == F.size("windows")
    places = bodies.select(*rest, F.when(~unique, F.sort_array(numbered)).alias("places"))
    # A window repeats if it equals its neighbour in hash order, on either side.
    after = F.slice("places", F.lit(2), F.size("places"))
    either = F.zip_with("places", after, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = places.select(*rest, F.sort_array(F.array_distinct(F.flatten(F.array_compact(either)))).alias("starts"))
    following = F.slice("starts", F.lit(2), F.greatest(F.size("starts"), F.lit(1)))
    covered = F.zip_with("starts", following, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0), lambda total, n: total + n)
    return starts.select(*rest, F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def judge(docs: DataFrame, trusted_ids: DataFrame, min_score: float | None = None) -> DataFrame:
    """One row per document: counts, ``score`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A
    document is dropped when it has under ``MIN_WORDS`` words, when more than
    ``MAX_REPEATED_PERCENT`` % of its words lie in repeated eight-word
    windows (``base_failed``), or when its score is below ``min_score``
    (that of ``fit_ratio`` if not given).
    A null or empty text has no words, so it fails. Repeated rows are judged
    alike, and an empty table gives an empty result.
    """
    weights, fitted = fit_ratio(docs, trusted_ids)
    hashed = hashed_words(docs, docs["doc_id"], docs["text"])
    hashed = hashed.withColumn("h4", _pairs(F.col("h2"), 2)).withColumn("h8", _pairs(F.col("h4"), 4))
    bodies = hashed.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(F.coalesce("text", F.lit("")), f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        _head(F.col("h8"), WINDOW - 1).alias("windows"),
        _score(weights, F.col("h1"), F.col("h2")).alias("score"),
    )
    # The generator keeps a filter on the verdict from being computed once more for every row.
    counted = _with_repeated_words(bodies).select(F.inline(F.array(F.struct("*"))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("score") >= (fitted if min_score is None else min_score))).alias("kept"), "score",
    )
