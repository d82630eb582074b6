"""Profiles against plain counting, and accuracy on texts that were not learnt from."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from vigilo.llm import language

SCHEMA = "doc_id long, text string, lang string, score string, lang_pred string"
WORDS = {
    "en": "the of and to in is that for with was this from are which have not they were".split(),
    "de": "der die und das ist nicht mit von den für auf eine sich auch werden über durch".split(),
    "fr": "le la les des est une dans pour que qui pas sur avec être ce sont été où".split(),
}


def made_up(lang: str, seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def test_counts_match_plain_counting():
    text = "Der Öl-Preis, 12 the THE ß\n x" * 3
    spaced = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
    expected = Counter(
        g for n in (1, 2, 3) for i in range(len(spaced) - n + 1)
        if (g := spaced[i : i + n]) != " " and not (n == 3 and g[1] == " ")
    )
    code = {sum(ord(c) << 21 * (len(g) - 1 - k) for k, c in enumerate(g)): n for g, n in expected.items()}
    codes, counts = language.count_ngrams(text)
    assert dict(zip(codes.tolist(), counts.tolist(), strict=True)) == code
    long_codes, long_counts = language.count_ngrams("ab " * 1_000_000)
    assert np.array_equal(long_codes, np.sort(long_codes)) and long_counts.max() >= 1_000_000


def test_unseen_texts_are_recognised(spark):
    learnt = [(i, made_up(lang, i, 40), lang, "x", "y") for lang in WORDS for i in range(15)]
    learnt += [(900, None, "en", "", ""), (901, "the", None, "", ""), (902, "", "de", "", "")]
    profiles = language.fit_profiles(spark.createDataFrame(learnt, SCHEMA))
    assert sorted(profiles) == ["de", "en", "fr"]
    texts = [(i, made_up(lang, 99 + i, n), lang, "", "") for lang in WORDS for i, n in enumerate((4, 10, 60, 5000))]
    odd = [(50, None, "en", "", ""), (51, "", "en", "", ""), (52, "12 !?\n", "en", "", ""), (None, "the the of", "en", "", "")]
    got = language.identify(spark.createDataFrame(texts + odd, SCHEMA), profiles).collect()
    assert [r.lang_pred for r in got] == [t[2] for t in texts] + ["und"] * 3 + ["en"]
    assert all(0 <= r.score <= 1 for r in got) and [r.score for r in got[-4:-1]] == [0.0] * 3


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert language.fit_profiles(none) == {}
    assert language.identify(none, {}).count() == 0
    assert language.Profiles({}).closest("the of") == ("und", 0.0)
