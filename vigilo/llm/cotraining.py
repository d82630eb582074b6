"""Quality classifier trained on two views of a page that teach each other.

One classifier sees what the text looks like, the other only the page's
metadata. In each round, both label unlabelled documents, and what one is sure
of becomes training data for the other. Afterwards each view's scores are
calibrated on labelled documents held back from training, and the evidence of
both is added up.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.rows import keep_rows
from vigilo.llm.text import staged

VIEWS = ("text", "metadata")
#: Labelled documents used for fitting, at most.
SAMPLE = 20_000
ROUNDS = 4
#: A view passes on a label where this share of held-back documents had it, and where chance alone
#: would not explain that: by so many standard deviations they had it more often than all documents.
CONFIDENCE = 0.97
DEVIATIONS = 2.6
#: Documents of each label that a view passes on in a round, at most.
PER_ROUND = 1_000
RIDGE = 1.0
HELD_BACK = 5
SOURCE_SLOTS, LANG_SLOTS = 32, 8
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"#*$%&", b"|<>{}[]=+_\\/~^@`", b"\n"]


def text_features(text: str | None) -> list[float]:
    """What a text looks like: its kinds of characters, its repetition and its length."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    found = text.split()
    n = max(len(found), 1)
    visible = max(int(counts.sum() - counts[[9, 10, 11, 12, 13, 32]].sum()), 1)
    shares = [math.sqrt(counts[list(c)].sum() / visible) for c in _CLASSES]
    same = sum(map(str.__eq__, found, found[1:])) / n
    return [*shares, math.sqrt(same), len(set(found)) / n**0.8, visible / n / 10, math.log1p(n), float(n < 20)]


def metadata_features(source: str | None, lang: str | None, n_chars: int | None) -> list[float]:
    """What is known about a page without its text."""
    slots = [0.0] * (SOURCE_SLOTS + LANG_SLOTS)
    slots[zlib.crc32((source or "").encode()) % SOURCE_SLOTS] = 1.0
    slots[SOURCE_SLOTS + zlib.crc32((lang or "").encode()) % LANG_SLOTS] = 1.0
    return [*slots, math.log1p(max(n_chars or 0, 0)), float(n_chars is None)]


@dataclass
class View:
    """A ridge-penalised logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray) -> View:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        view = View(mean, scale, np.zeros(x.shape[1] + 1))
        z = view._inputs(x)
        penalty = np.diag([RIDGE] * x.shape[1] + [1e-6])
        for _ in range(25):
            p = _chance(z @ view.weights)
            step = np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ view.weights)
            view.weights = view.weights + step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        return view

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.clip((x - self.mean) / self.scale, -10, 10), np.ones((len(x), 1))])

    def evidence(self, x: np.ndarray) -> np.ndarray:
        """Calibrated log odds of good quality."""
        return self.slope * (self._inputs(x) @ self.weights) + self.shift

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Fit slope and shift to labelled rows that were not trained on."""
        if 0 < y.sum() < len(y):
            odds = self.evidence(x)[:, None]
            fitted = View.fit(odds, y)
            slope = fitted.weights[0] / fitted.scale[0]
            self.slope, self.shift = float(slope), float(fitted.weights[1] - slope * fitted.mean[0])


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass
class QualityModel:
    """Both views, the log odds of good quality before any evidence, and how many labels each view has passed on."""

    text: View | None
    metadata: View | None
    prior: float = 0.0
    passed: dict[str, int] = field(default_factory=dict)

    def score(self, text_x: np.ndarray, metadata_x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of good quality: by both views, by the text and by the metadata."""
        if self.text is None or self.metadata is None or not len(text_x):
            return (np.ones(len(text_x)),) * 3
        a, b = self.text.evidence(text_x), self.metadata.evidence(metadata_x)
        return _chance(a + b - self.prior), _chance(a), _chance(b)


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    text = [text_features(t.as_py()) for t in batch.column("text")]
    known = zip(*(batch.column(c).to_pylist() for c in ("source", "lang", "n_chars")), strict=True)
    return np.array(text, dtype=float), np.array([metadata_features(*k) for k in known], dtype=float)


def _sure_from(view: View, x: np.ndarray, y: np.ndarray, label: int) -> float:
    """The evidence from which on ``view`` is surely right about ``label``, judged on held-back rows; infinite if it never is."""
    evidence = (1 if label else -1) * view.evidence(x)
    order = np.argsort(-evidence, kind="stable")
    evidence, right = evidence[order], np.cumsum(y[order] == label)
    seen = np.arange(1, len(y) + 1)
    share, spread = right / seen, DEVIATIONS**2 / seen
    at_least = (share + spread / 2 - np.sqrt(spread * share * (1 - share) + spread**2 / 4)) / (1 + spread)
    # Rows with equal evidence are passed on together or not at all.
    enough = (share >= CONFIDENCE) & (at_least > np.mean(y == label)) & np.append(evidence[1:] < evidence[:-1], True)
    return float(evidence[np.flatnonzero(enough)[-1]]) if enough.any() else math.inf


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def _surest(pool: DataFrame, views: dict[str, View], limits: dict[tuple[str, int], float], used: dict[str, set[int]]) -> pa.Table:
    """The ``PER_ROUND`` documents of each label that each view is surest of, out of all unlabelled ones."""
    schema = pa.schema([("teacher", pa.string()), ("label", pa.int32()), ("sure", pa.float64()), ("id", pa.int64()), *((c, pa.list_(pa.float32())) for c in VIEWS)])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for teacher, view in views.items():
                evidence = view.evidence(_matrix(batch.column(teacher))) if len(ids) else np.empty(0)
                fresh = ~np.isin(ids, list(used[teacher]))
                for label in (0, 1):
                    sure = evidence if label else -evidence
                    rows = np.flatnonzero((sure >= limits[teacher, label]) & fresh)
                    rows = rows[np.argsort(-sure[rows], kind="stable")][:PER_ROUND]
                    part = batch.take(pa.array(rows))
                    named = [pa.array([teacher] * len(rows), pa.string()), pa.array([label] * len(rows), pa.int32()), pa.array(sure[rows])]
                    yield pa.RecordBatch.from_arrays([*named, part.column("id"), *(part.column(c) for c in VIEWS)], schema=schema)

    columns = "teacher string, label int, sure double, id long, text array<float>, metadata array<float>"
    found = pool.select("id", *VIEWS).mapInArrow(chosen, columns)
    order = [F.col("sure").desc(), F.xxhash64("id")]
    # Ranked in parts first, so that no task gets the candidates of all others.
    for group in (["teacher", "label", F.pmod(F.xxhash64("id"), F.lit(64))], ["teacher", "label"]):
        found = found.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("place") <= PER_ROUND)
    return found.select("teacher", "label", "id", *VIEWS).toArrow()


def _with_features(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``id, label`` and the features of both views for every document with an id."""
    rows = docs.select(
        docs["doc_id"].cast("long").alias("id"), docs["text"], docs["source"].cast("string").alias("source"),
        docs["lang"].cast("string").alias("lang"), docs["n_chars"].cast("long").alias("n_chars"),
    ).where("id IS NOT NULL")
    rows = rows.join(F.broadcast(known), F.col("id") == F.col("doc_id"), "left")

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = [pa.array(list(x.astype(np.float32)), pa.list_(pa.float32())) for x in _features(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *views], names=["id", "label", *VIEWS])

    needed = rows.select("id", "label", "text", "source", "lang", "n_chars")
    return needed.mapInArrow(computed, "id long, label double, text array<float>, metadata array<float>")


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on ``docs`` and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Uses at most ``SAMPLE`` labelled documents, the first by hash of their id,
    which bounds what reaches the driver. What a view passes on comes from all
    other documents. Null ids and labels are left out; of several labels for
    one id the lowest counts. With one class only there is nothing to tell apart.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    features = staged(_with_features(docs, known), "quality_features")
    labelled = features.where("label IS NOT NULL").dropDuplicates(["id"]).toArrow().sort_by("id").combine_chunks()
    y = labelled["label"].to_numpy()
    held = np.arange(len(y)) % HELD_BACK == 0
    if len({*y[~held]}) < 2:
        return QualityModel(None, None)
    x = {name: _matrix(labelled[name].combine_chunks()) for name in VIEWS}
    lessons = {name: [(x[name][~held], y[~held])] for name in VIEWS}
    used: dict[str, set[int]] = {name: set() for name in VIEWS}
    for turn in range(ROUNDS + 1):
        views = {name: View.fit(np.vstack([rows for rows, _ in part]), np.concatenate([v for _, v in part])) for name, part in lessons.items()}
        for name, view in views.items():
            view.calibrate(x[name][held], y[held])
        limits = {(name, label): _sure_from(view, x[name][held], y[held], label) for name, view in views.items() for label in (0, 1)}
        if turn == ROUNDS or min(limits.values()) == math.inf:
            break
        passed = _surest(features.where("label IS NULL"), views, limits, used)
        for teacher, pupil in (VIEWS, VIEWS[::-1]):
            rows = passed.filter(pc.equal(passed["teacher"], teacher)).combine_chunks()
            if len(rows):
                used[teacher].update(rows["id"].to_pylist())
                lessons[pupil].append((_matrix(rows[pupil].combine_chunks()), rows["label"].to_numpy().astype(float)))
    good = y[held].sum() + 0.5
    return QualityModel(*(views[name] for name in VIEWS), math.log(good / (held.sum() - good + 1)), {name: len(ids) for name, ids in used.items()})


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score, text_score, metadata_score, kept)`` for every row of ``docs``.

    Scores are chances of good quality, and half or more is kept. A null text
    counts as an empty one, and null metadata as a value of its own. A model
    that saw one class only keeps everything.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both, text, metadata = model.score(*_features(batch))
            columns = [batch.column("doc_id"), pa.array(both), pa.array(text), pa.array(metadata), pa.array(both >= 0.5)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "text_score", "metadata_score", "kept"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"], docs["source"].cast("string").alias("source"), docs["lang"].cast("string").alias("lang"), docs["n_chars"].cast("long").alias("n_chars"))
    return rows.mapInArrow(judged, "doc_id long, score double, text_score double, metadata_score double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that ``score`` would keep, with all their columns."""
    return keep_rows(docs, lambda batch: model.score(*_features(batch))[0] >= 0.5)
