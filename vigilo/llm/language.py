"""Language identification by rank-order profiles.

A language's profile lists its most frequent character n-grams in order. A
text is given the language whose profile order is closest to its own, by the
sum of how far each n-gram is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 300
UNKNOWN = "und"
#: Characters counted at a time, to bound memory on very long texts.
CHARS_AT_ONCE = 1 << 20
SPACE = 32


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters of a text, as sorted codes, and their counts.

    Letters count in lower case. Everything between two words is one space,
    which n-grams may start or end with.
    """
    codes, counts = [], []
    for start in range(0, len(text), CHARS_AT_ONCE):
        points = np.frombuffer(text[start : start + CHARS_AT_ONCE].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        points = np.where(_letters()[points], points, SPACE).astype(np.int64)
        points = np.concatenate([[SPACE], points, [SPACE]])
        points = points[np.concatenate([[True], (points[1:] != SPACE) | (points[:-1] != SPACE)])]
        pairs = points[:-1] << 21 | points[1:]
        threes = pairs[:-1] << 21 | points[2:]
        found = np.concatenate([points[points != SPACE], pairs, threes[points[1:-1] != SPACE]])
        if len(points) > 1:
            part = np.unique(found, return_counts=True)
            codes.append(part[0])
            counts.append(part[1])
    if len(codes) < 2:
        return (codes[0], counts[0]) if codes else (np.empty(0, np.int64), np.empty(0, np.int64))
    merged, place = np.unique(np.concatenate(codes), return_inverse=True)
    return merged, np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)


def fit_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """Each language's ``PROFILE`` most frequent n-grams, over every row of ``docs`` (``text``, ``lang``).

    Rows with a null text or language are left out. What reaches the driver is
    bounded by the number of languages.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                by_lang.setdefault(lang.as_py(), []).append(text.as_py())
            for lang, texts in by_lang.items():
                codes, counts = count_ngrams("\n".join(texts))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], names=["lang", "ngram", "n"])

    labelled = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    totals = labelled.mapInArrow(counted, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("rank", rank).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.ngram)
    return profiles


class Profiles:
    """Language profiles ready to compare texts with."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.langs = sorted(profiles)
        self.ngrams = np.unique(np.concatenate([np.array(p, dtype=np.int64) for p in profiles.values()] or [np.zeros(1, np.int64)]))
        self.ranks = np.full((len(self.ngrams) + 1, len(self.langs)), -1, dtype=np.int64)  # the last row: in no profile
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.ngrams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language closest to a text, and how close it is: 1 for the same order, 0 for nothing shared."""
        codes, counts = count_ngrams(text or "")
        if not self.langs or not (codes < 1 << 21).any():  # no single letter
            return UNKNOWN, 0.0
        order = np.lexsort((codes, -counts))[:PROFILE]
        codes = codes[order]
        place = np.searchsorted(self.ngrams, codes)
        place[place == len(self.ngrams)] = 0
        place = np.where(self.ngrams[place] == codes, place, len(self.ngrams))
        ranks = self.ranks[place]
        away = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(codes))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return self.langs[best], float(1 - away[best] / (PROFILE * len(codes)))


def identify(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id") -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row of ``docs``, from its whole ``text`` alone.

    A null text or one without letters gets ``und`` and score 0, as does every
    text when there are no profiles. Equal distances go to the first language
    in alphabetical order.
    """
    model = Profiles(profiles)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.closest(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "lang_pred", "score"])

    rows = docs.select(docs[id_col].cast("long").alias(id_col), docs["text"])
    return rows.mapInArrow(judged, f"`{id_col}` long, lang_pred string, score double")
