"""Benchmark decontamination: test passages in training text, even with words replaced.

Words are hashed, and fixed masks pick some of the words in each short window
while ignoring the others. A window of a document whose picked words equal
those of a benchmark item is a hit, whatever the ignored words are. Around
each hit, the item is laid over the document, and a long enough stretch of
equal words is a leak, even if the rest of the item is missing. Where that
finds nothing, both are aligned, so that added or left out words do no harm.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.rows import keep_rows

#: Positions marked 1 must be equal, the others may differ.
MASKS = ("111011", "1101000111", "1010110011")
#: Share of a passage's words that must be equal.
MIN_SIMILARITY = 0.8
#: Words of the shortest passage of an item that counts; a shorter item counts as a whole.
MIN_PASSAGE = 13
#: Words on each side of a hit that are aligned.
AROUND = 32
#: A phrase of as many words as the shortest mask that so many different items have says nothing about any of them.
SHARED_BY = 10
#: Benchmark text searched for at a time, in bytes; larger benchmarks take several passes. Its index,
#: which every worker holds, takes about 13 times as much.
BLOCK_BYTES = 16 << 20
BYTES_AT_ONCE = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(128)] + [True] * 128)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    inverse = np.full(BYTES_AT_ONCE, pow(_MULTIPLIER, -1, 1 << 64), dtype=np.uint64)
    powers = np.full(BYTES_AT_ONCE, _MULTIPLIER, dtype=np.uint64)
    powers[0] = inverse[0] = 1
    return np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of a text: a run of letters and digits, whatever their case.

    A word longer than ``BYTES_AT_ONCE`` bytes is hashed in pieces of that size.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8)
    powers, inverse = _powers()
    found, start = [], 0
    while start < len(data):
        end = min(start + BYTES_AT_ONCE, len(data))
        inside = _IN_WORD[data[start:end]]
        if end < len(data) and inside[-1] and not inside.all():  # do not cut the last word
            end = start + int(np.flatnonzero(~inside)[-1]) + 1
            inside = inside[: end - start]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        sums = np.zeros(end - start + 1, dtype=np.uint64)
        np.cumsum((data[start:end].astype(np.uint64) + np.uint64(1)) * powers[: end - start], out=sums[1:])
        hashes = (sums[edges[1::2]] - sums[edges[::2]]) * inverse[edges[::2]]
        hashes = (hashes ^ hashes >> 32) * np.uint64(0xD6E8FEB86659FD93)
        found.append(hashes ^ hashes >> 32)
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _masked(words: np.ndarray, mask: str, number: int) -> np.ndarray:
    """A hash of the picked words for each window of a text."""
    n = max(len(words) - len(mask) + 1, 0)
    total = np.full(n, number + 1, dtype=np.uint64)
    for k, picked in enumerate(mask):
        if picked == "1":
            total = (total ^ words[k : k + n]) * np.uint64(_MULTIPLIER)
            total ^= total >> 29
    return total


def _passage(in_item: np.ndarray, in_text: np.ndarray, needed: int) -> int | None:
    """Where in the text a passage of an item begins, given the places of their equal words in order.

    A passage has ``needed`` equal words or more, and they are at least
    ``MIN_SIMILARITY`` of its words; changed, added and missing ones count.
    """
    if len(in_item) < needed:
        return None
    length = np.concatenate([[0], np.cumsum(np.maximum(np.diff(in_item), np.diff(in_text)))])
    balance = np.arange(len(length)) - MIN_SIMILARITY * length
    least = np.minimum.accumulate(balance[: len(balance) - needed + 1])
    gain = balance[needed - 1 :] - least
    end = np.argmax(gain)
    return int(in_text[np.argmin(balance[: end + 1])]) if gain[end] >= MIN_SIMILARITY - 1 - 1e-9 else None


def _aligned(item: np.ndarray, words: np.ndarray, place: int, at: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal words, in order, around a hit at ``place`` of the item and ``at`` of the text."""
    a, b = max(place - AROUND, 0), max(at - AROUND, 0)
    matcher = SequenceMatcher(None, item[a : place + AROUND].tolist(), words[b : at + AROUND].tolist(), autojunk=False)
    pairs = np.array([(a + m.a + k, b + m.b + k) for m in matcher.get_matching_blocks() for k in range(m.size)], dtype=np.int64)
    return pairs.reshape(-1, 2)[:, 0], pairs.reshape(-1, 2)[:, 1]


def _own_words(items: list[np.ndarray]) -> list[np.ndarray]:
    """``items`` with 0, which no text has, for the words of phrases that ``SHARED_BY`` different items have.

    An item with too few words of its own stays as it is.
    """
    phrase = "1" * len(MASKS[0])
    different = {words.tobytes(): np.unique(_masked(words, phrase, 0)) for words in items}
    phrases, counts = np.unique(np.concatenate([*different.values(), np.empty(0, np.uint64)]), return_counts=True)
    shared = phrases[counts >= SHARED_BY]
    own = []
    for words in items:
        starts = np.flatnonzero(np.isin(_masked(words, phrase, 0), shared))
        left = words.copy()
        left[(starts[:, None] + np.arange(len(phrase))).ravel()] = 0
        own.append(left if np.count_nonzero(left) >= len(phrase) else words)
    return own


class Benchmark:
    """Benchmark items indexed by their masked windows."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        known = [(item, words) for item, text in items if len(words := word_hashes(text)) >= len(MASKS[0])]
        self.items = list(zip([item for item, _ in known], _own_words([words for _, words in known]), strict=True))
        self.sizes = [np.count_nonzero(words) for _, words in self.items]
        self.needed = [math.ceil(MIN_SIMILARITY * min(size, MIN_PASSAGE)) for size in self.sizes]
        parts = [
            (hashes := _masked(words, mask, m), np.full(len(hashes), i), np.arange(len(hashes)))
            for i, (_, words) in enumerate(self.items) for m, mask in enumerate(MASKS)
        ]
        seeds, item, place = (np.concatenate([p[k] for p in parts]) if parts else np.empty(0, np.int64) for k in range(3))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.place = seeds[order].astype(np.uint64), item[order], place[order]
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.seeds >> 42] = True

    def leaks(self, text: str | None) -> list[tuple[int, int, float]]:
        """``(item_id, first word, similarity)`` of each item found in a text, at its best place."""
        words = word_hashes(text)
        tried, best = defaultdict(set), {}
        for m, mask in enumerate(MASKS):
            seeds = _masked(words, mask, m)
            at = np.flatnonzero(self.maybe[seeds >> 42])
            first = np.searchsorted(self.seeds, seeds[at], "left")
            last = np.searchsorted(self.seeds, seeds[at], "right")
            for a, lo, hi in zip(at[last > first].tolist(), first[last > first].tolist(), last[last > first].tolist(), strict=True):
                for i, place in zip(self.item[lo:hi].tolist(), self.place[lo:hi].tolist(), strict=True):
                    tried[i, a - place].add(a)

        def found(i: int, equal: int, first: int) -> None:
            item_id = self.items[i][0]
            best[item_id] = max(best.get(item_id, (0.0, 0)), (equal / self.sizes[i], -first))

        for i, start in tried:
            item = self.items[i][1]
            low, high = max(start, 0), min(start + len(item), len(words))
            same = low + np.flatnonzero(words[low:high] == item[low - start : high - start])
            if len(same) / self.sizes[i] >= MIN_SIMILARITY:
                found(i, len(same), low)
            elif (first := _passage(same, same, self.needed[i])) is not None:
                found(i, len(same), first)
        for (i, start), hits in tried.items():
            item_id, item = self.items[i]
            last = -AROUND
            for at in sorted(hits) if item_id not in best else ():
                if at - last >= AROUND // 2:
                    last = at
                    in_item, in_text = _aligned(item, words, at - start, at)
                    if (first := _passage(in_item, in_text, self.needed[i])) is not None:
                        found(i, len(in_item), first)
        return sorted(((item_id, -low, alike) for item_id, (alike, low) in best.items()), key=lambda leak: (leak[0] is None, leak))


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in parts of about ``BLOCK_BYTES``, one at a time."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = 1 + size // BLOCK_BYTES
    for k in range(n):
        yield Benchmark([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, similarity)`` for each benchmark item found in a document.

    An item (``item_id``, ``text``) is found where a passage of it with
    ``MIN_PASSAGE`` words or more, or the whole of a shorter item, has at least
    ``MIN_SIMILARITY`` of its words equal. ``similarity`` is the share of the
    item's words found at that place, so it is low for a short quotation.
    Items with fewer words than the shortest mask are too short to tell from
    chance and are not searched for. Phrases that ``SHARED_BY`` different items
    have, such as instructions, do not count. Items with the same id, or with
    none, are reported as one, at the best place. Null and empty texts contain nothing. Repeated rows of
    ``docs`` are each reported. Clean documents give no row.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    schema = "doc_id long, item_id long, first_word long, similarity double"
    found = None
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(doc.as_py(), *leak) for doc, text in zip(batch.column(0), batch.column(1), strict=True) for leak in shared.value.leaks(text.as_py())]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "first_word", "similarity"), h, strict=True)) for h in hits],
                    schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("similarity", pa.float64())]),
                )

        part = rows.mapInArrow(searched, schema)
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        docs = keep_rows(docs, lambda batch, shared=shared: [not shared.value.leaks(t.as_py()) for t in batch.column("text")])
    return docs
