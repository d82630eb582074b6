"""Finding and collapsing stretches of text that repeat with a period.

A run is a stretch of words that equals itself shifted by its period, such as a
generator stuck in a loop. Every word of a run occurs in it at least twice. A
word that occurs once in a segment therefore ends every run there and splits
the segment; the parts are split again until none has such a word. Only what
is left is scanned for words that agree at a lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A run has at least this many words, and at least two periods.
LEAST_WORDS = 12
#: Lags below ``GRID_LAG`` are compared at every word, longer ones at places ``lag - PROBE + 1`` apart.
PROBE = 8
GRID_LAG = 16
#: Pairs of places that are compared at once.
PAIRS_AT_ONCE = 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"


def surviving_segments(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """``(start, end)`` of the stretches of ``words`` (numbers) in which every word occurs at least twice."""
    done, todo = [], [(0, len(words))]
    while todo:
        start, end = todo.pop()
        if end - start < least:
            continue
        _, number, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[number] < 2) + start
        if len(rare):
            edges = np.concatenate([[start - 1], rare, [end]])
            long_enough = np.flatnonzero(np.diff(edges) > least)
            todo += [(int(edges[k]) + 1, int(edges[k + 1])) for k in long_enough]
        else:
            done.append((start, end))
    return sorted(done)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences share at their start."""
    done, step, n = 0, 64, min(len(a), len(b))
    while done < n:
        differing = a[done : min(done + step, n)] != b[done : min(done + step, n)]
        first = int(differing.argmax())
        if differing[first]:
            return done + first
        done, step = done + len(differing), step * 4
    return n


def _short_lags(words: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(start, end, lag)`` of the stretches that repeat with a lag under ``GRID_LAG``."""
    for lag in range(1, min(GRID_LAG, len(words) // 2 + 1)):
        differing = np.flatnonzero(words[lag:] != words[:-lag])
        edges = np.concatenate([[-1], differing, [len(words) - lag]])
        for k in np.flatnonzero(np.diff(edges) - 1 >= max(least, 2 * lag) - lag).tolist():
            yield int(edges[k]) + 1, int(edges[k + 1]) + lag, lag


def _grid_pairs(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags at which ``PROBE`` words agree, by lag.

    A stretch with two periods agrees with itself over a whole period, which
    holds one of the places that are ``lag - PROBE + 1`` apart. All lags
    together thus take about n log n comparisons.
    """
    n = len(words)
    probes = np.zeros(n - PROBE + 1, np.uint64)
    for k in range(PROBE):
        probes = (probes + words[k : n - PROBE + 1 + k].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        probes ^= probes >> np.uint64(29)
    lags = np.arange(GRID_LAG, n // 2 + 1)
    counts = (n - lags - PROBE) // (lags - PROBE + 1) + 1
    ends = np.cumsum(counts)
    first = 0
    while first < len(lags):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PAIRS_AT_ONCE)))
        some = counts[first:last]
        lag = np.repeat(lags[first:last], some)
        place = (np.arange(len(lag)) - np.repeat(np.cumsum(some) - some, some)) * (lag - PROBE + 1)
        same = probes[place] == probes[place + lag]
        yield place[same], lag[same]
        first = last


def _long_lags(words: np.ndarray, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """``(start, end, lag)`` of the stretches that repeat with a lag from ``GRID_LAG`` on, by lag.

    Places inside a run whose period divides the lag belong to that run and are passed over.
    """
    if len(words) < 2 * GRID_LAG:
        return
    period, until = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)

    def remember(start: int, end: int, lag: int) -> None:
        longer = until[start:end] < end
        period[start:end][longer] = lag
        until[start:end][longer] = end

    for run in known:
        remember(*run)
    for places, lags in _grid_pairs(words):
        current = covered = 0
        for place, lag in zip(places.tolist(), lags.tolist(), strict=True):
            if lag != current:
                current, covered = lag, 0
            inside = period[place] and lag % period[place] == 0 and place + lag + PROBE <= until[place]
            if place < covered or inside:
                continue
            after = _agreeing(words[place:], words[place + lag :])
            before = _agreeing(words[:place][::-1], words[: place + lag][::-1])
            covered = place + after
            if before + after >= lag:
                run = (place - before, place + after + lag, lag)
                remember(*run)
                yield run


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words`` (numbers that stand for words), in this order.

    A run has at least ``least`` words and two periods, its period is the
    smallest, and no neighbouring word continues it.
    """
    found: dict[tuple[int, int], int] = {}
    for start, end in surviving_segments(words, least):
        segment = words[start:end]
        short = list(_short_lags(segment, least))
        for first, last, lag in [*short, *_long_lags(segment, short)]:
            if last - first >= least:
                # The same stretch also repeats with multiples of its period, which come later.
                found.setdefault((start + first, start + last), lag)
    return sorted((first, last - first, lag) for (first, last), lag in found.items())


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """``words`` without those that only repeat a run's first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join(word for word, over in zip(words, np.cumsum(edges).tolist()) if not over).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of every row of ``docs`` (``doc_id``, ``text``) and its text without the repeats.

    Gives ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and
    ``period`` in words, ordered so) and ``collapsed``: the words that no run
    contains after its first period, joined by spaces. Words are split at ASCII
    white space. A null or blank text has no words and no runs, and other
    columns are ignored. Rows are independent, so repeated rows give repeated results.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            sizes, runs, texts = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().split()
                numbers: dict[bytes, int] = {}
                found = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
                sizes.append(len(words))
                runs.append([{"start": s, "length": length, "period": p} for s, length, p in found])
                texts.append(_collapsed(words, found) if found else b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, runs_type), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(collapse, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")
