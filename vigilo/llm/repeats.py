"""Removing long passages that occur anywhere else in the corpus.

A passage is a string of ``LENGTH`` bytes. Comparing all of them is avoided by
anchors: in every passage, the short string with the least hash is its anchor.
Equal passages have equal anchors at the same place, so only passages around
an anchor that occurs twice are compared. Neighbouring passages mostly share
their anchor and travel as one piece of text.

The pieces around one anchor are compared by sorting: the text from the anchor
on, and the text before it read backwards. Neighbours in both orders show how
far two pieces agree around the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.suffixes import common_prefix, sorted_order
from vigilo.llm.text import staged

LENGTH = 400
ANCHOR = 32
#: Passage starts looked at together; the place of an anchor must fit in ``PLACE_BITS``.
STARTS_AT_ONCE = 1 << 19
PLACE_BITS = 20
#: Anchors that occur more often are handled by hashing each passage, without gathering pieces.
GATHERED = 10_000
_MULTIPLIER = 0x9E3779B97F4A7C15

RUNS = "key long, anchor long, start long, size int, place int"


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    n = STARTS_AT_ONCE + LENGTH
    powers, inverse = np.full(n, _MULTIPLIER, np.uint64), np.full(n, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    return np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each ``width`` neighbours, from running minima within blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], onward[width - 1 : width - 1 + n])


def find_runs(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """``(anchor, start, size, place)`` arrays: passages from ``start`` on, ``size`` of them, share the anchor at ``place`` after ``start``."""
    powers, inverse = _powers()
    whole = np.frombuffer(data, dtype=np.uint8)
    for first in range(0, len(data) - LENGTH + 1, STARTS_AT_ONCE):
        part = whole[first : first + STARTS_AT_ONCE + LENGTH - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers[: len(part)], out=sums[1:])
        hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(part) - ANCHOR + 1]
        hashes = (hashes ^ hashes >> 32) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> 32
        ranked = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
        places = (_sliding_min(ranked, LENGTH - ANCHOR + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        sizes = np.diff(np.append(starts, len(places)))
        yield hashes[places[starts]].view(np.int64), starts + first, sizes, places[starts] - starts


def agreeing(befores: list[bytes], afters: list[bytes]) -> list[tuple[int, int]]:
    """How far each piece is covered before and after the anchor by passages that another piece has too.

    ``befores`` are read backwards. Pieces in no such passage get ``(0, 0)``.
    """
    n = len(afters)

    def ordered(strings: list[bytes], known: int) -> tuple[np.ndarray, np.ndarray]:
        order = sorted_order(strings, known)
        return np.array(order), np.array([common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:])])

    def groups(order: np.ndarray, shared: np.ndarray, least: int) -> np.ndarray:
        number = np.empty(n, dtype=np.int64)
        number[order] = np.concatenate([[0], np.cumsum(shared < least)])
        return number

    (order_a, shared_a), (order_b, shared_b) = ordered(afters, ANCHOR), ordered(befores, 0)
    # A passage has ``t`` bytes after the anchor's start. Who agrees changes only at these values of t.
    turns = np.unique(np.concatenate([[0, LENGTH + 1], shared_a + 1, LENGTH - shared_b]).clip(0, LENGTH + 1))
    most_before, most_after = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for low, high in zip(turns[:-1].tolist(), (turns[1:] - 1).tolist(), strict=True):
        both = groups(order_a, shared_a, low) * n + groups(order_b, shared_b, LENGTH - low)
        _, number, counts = np.unique(both, return_inverse=True, return_counts=True)
        shared = counts[number] > 1
        most_before[shared] = np.maximum(most_before[shared], LENGTH - low)
        most_after[shared] = np.maximum(most_after[shared], high)
    return list(zip(most_before.tolist(), most_after.tolist(), strict=True))


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            (np.full(len(run[0]), key.as_py()), *run)
            for key, text in zip(batch.column("key"), batch.column("text"), strict=True) for run in find_runs((text.as_py() or "").encode())
        ]
        if found:
            key, anchor, start, size, place = (np.concatenate([f[k] for f in found]) for k in range(5))
            columns = [pa.array(key), pa.array(anchor), pa.array(start), pa.array(size.astype(np.int32)), pa.array(place.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "anchor", "start", "size", "place"])


def _pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.int64()), ("anchor", pa.int64()), ("start", pa.int64()), ("place", pa.int32()), ("often", pa.bool_()), ("piece", pa.binary())])
    for batch in batches:
        for key, text, runs in zip(*(batch.column(c) for c in ("key", "text", "runs")), strict=True):
            data, runs = text.as_py().encode(), runs.as_py()
            for at in range(0, len(runs), 20_000):
                rows = [
                    {"key": key.as_py(), "anchor": r["anchor"], "start": r["start"], "place": r["place"], "often": r["often"], "piece": data[r["start"] : r["start"] + r["size"] - 1 + LENGTH]}
                    for r in runs[at : at + 20_000]
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, starts, ends = [], [], []
        for group in batch.column("pieces"):
            pieces = group.as_py()
            befores = [p["piece"][: p["place"]][::-1] for p in pieces]
            afters = [p["piece"][p["place"] :] for p in pieces]
            for p, (before, after) in zip(pieces, agreeing(befores, afters), strict=True):
                if before + after:
                    keys.append(p["key"])
                    starts.append(p["start"] + p["place"] - before)
                    ends.append(p["start"] + p["place"] + after)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=["key", "start", "end"])


def _hashed_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, start, piece in zip(*(batch.column(c) for c in ("key", "start", "piece")), strict=True):
            data = piece.as_py()
            # With 128 bits, different passages have different hashes at any size of corpus.
            digests = b"".join([xxhash.xxh3_128_digest(data[k : k + LENGTH]) for k in range(len(data) - LENGTH + 1)])
            hashes = np.frombuffer(digests, np.int64).reshape(-1, 2)
            starts = np.arange(len(hashes)) + start.as_py()
            same = [pa.array(np.full(len(hashes), value.as_py())) for value in (key, start)]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), same[0], pa.array(starts), same[1]], names=["passage", "more", "key", "start", "piece_start"])


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """``(key, start, end)`` byte spans of repeated passages in ``keyed`` (``key``, ``text``); spans may overlap."""
    runs = staged(keyed.mapInArrow(_runs_of, RUNS), "passage_runs")
    # Written on its own, so that the join below can split the runs of a hot anchor over tasks.
    often = staged(runs.groupBy(F.col("anchor").alias("seen")).agg(F.count("*").alias("n")).where("n > 1"), "passage_anchors")
    runs = runs.join(often, F.col("anchor") == F.col("seen")).withColumn("often", F.col("n") > GATHERED)
    by_text = runs.groupBy(F.col("key").alias("run_key")).agg(F.collect_set(F.struct("anchor", "start", "size", "place", "often")).alias("runs"))
    pieces = keyed.join(by_text, F.col("key") == F.col("run_key")).select("key", "text", "runs").mapInArrow(
        _pieces_of, "key long, anchor long, start long, place int, often boolean, piece binary"
    )
    pieces = staged(pieces, "passage_pieces")
    gathered = pieces.where("NOT often").groupBy("anchor").agg(F.collect_list(F.struct("key", "start", "place", "piece")).alias("pieces"))
    compared = gathered.where(F.size("pieces") > 1).select("pieces").mapInArrow(_compared, "key long, start long, end long")

    passages = pieces.where("often").select("key", "start", "piece").mapInArrow(_hashed_passages, "passage long, more long, key long, start long, piece_start long")
    # Written on its own, so that the join can split a passage that very many texts share.
    twice = staged(passages.groupBy(F.col("passage").alias("known"), F.col("more").alias("known_more")).agg(F.count("*").alias("n")).where("n > 1"), "passage_counts")
    counted = passages.join(twice, (F.col("passage") == F.col("known")) & (F.col("more") == F.col("known_more"))).groupBy("key", "piece_start").agg(F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end"))
    return compared.union(counted.select("key", "start", "end"))


def _cut(data: bytes, spans: list[dict]) -> tuple[bytes, list[dict]]:
    """``data`` without its spans, and these merged where they overlap or touch."""
    kept, merged, done = [], [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if merged and span["start"] <= done:
            merged[-1]["end"] = max(done, span["end"])
        else:
            kept.append(data[done : span["start"]])
            merged.append(dict(span))
        done = merged[-1]["end"]
    return b"".join([*kept, data[done:]]), merged


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every row of ``docs`` (``doc_id``, ``text``) without repeated passages.

    Gives ``doc_id``, ``n_bytes`` (of the whole text), ``removed`` (``start``
    and ``end`` of each separate cut) and ``kept``, the bytes left, which may
    end within a character. A byte goes if any string of ``LENGTH`` bytes over
    it also starts elsewhere, in another row or in the same; all copies go.
    Repeated rows thus remove each other. A null text is an empty one, and
    texts under ``LENGTH`` bytes lose nothing.
    """
    keyed = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"], F.xxhash64(docs["doc_id"], docs["text"]).alias("key"))
    spans = repeated_spans(keyed.select("key", "text"))
    by_text = spans.groupBy(F.col("key").alias("span_key")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = [(text.as_py() or "").encode() for text in part.column("text")]
                rows = [_cut(text, spans or []) for text, spans in zip(texts, part.column("spans").to_pylist(), strict=True)]
                columns = [part.column("doc_id"), pa.array(list(map(len, texts)), pa.int64()), pa.array([r[1] for r in rows], cuts), pa.array([r[0] for r in rows], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "removed", "kept"])

    joined = keyed.join(by_text, F.col("key") == F.col("span_key"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
