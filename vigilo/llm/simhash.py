"""Near-duplicate documents by SimHash fingerprints, matched with BK-trees.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints
within a few bits of each other are linked, and linked documents form groups.

Links are found in shards. The 64 bits are cut into blocks, a few more than
the radius allows to differ. Two fingerprints within the radius agree on all
but at most ``radius`` blocks, so they share a shard for one choice of blocks.
A BK-tree per shard finds the links inside it. With eight blocks and radius 2,
a shard leaves 16 bits open, so it holds at most 65,536 distinct fingerprints
however many documents there are; copies of one fingerprint count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.llm.components import connected_components
from vigilo.llm.text import lower_ascii, staged

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCK_BITS = 8
#: Shingles hashed at a time, to bound memory on very long texts.
SHINGLES_AT_ONCE = 1 << 16
SPACES = " \t\n\x0b\x0c\r"
_TO_SPACE = str.maketrans(dict.fromkeys(SPACES, " "))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text: each bit is the majority over all its shingles' hashes.

    Words are runs of anything but ASCII white space. A text shorter than a
    shingle is one shingle; without any word the fingerprint is 0.
    """
    found = [w for w in (text or "").translate(_TO_SPACE).split(" ") if w]
    if not found:
        return 0
    width = min(shingle_words, len(found))
    n = len(found) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, n, SHINGLES_AT_ONCE):
        end = min(start + SHINGLES_AT_ONCE, n)
        shingles = map(" ".join, zip(*(found[start + k : end + k] for k in range(width)), strict=True))
        hashes = np.fromiter((digest(s, SEED) for s in shingles), dtype=np.uint64, count=end - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` for every row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["id", "fingerprint"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), lower_ascii(docs["text"]).alias("text"))
    return rows.mapInArrow(hashed, "id long, fingerprint long")


class BKTree:
    """A BK-tree over distinct 64-bit values, searched for many values at once.

    Each node holds one value. Its children are keyed by the Hamming distance
    of everything below them to that value, so a search for values within
    ``radius`` only follows the keys within ``radius`` of its own distance.
    """

    def __init__(self, values: np.ndarray):
        self.value = values[0]
        rest = values[1:]
        away = np.bitwise_count(rest ^ self.value)
        self.children = {int(d): BKTree(rest[away == d]) for d in np.unique(away)}

    def links(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
        """Groups of queries with the tree value they are within ``radius`` of."""
        away = np.bitwise_count(queries ^ self.value)
        near = queries[away <= radius]
        if len(near):
            yield near, self.value
        for distance, child in self.children.items():
            follow = queries[(away >= distance - radius) & (away <= distance + radius)]
            if len(follow):
                yield from child.links(follow, radius)


def _shard_keys(value: Column, radius: int) -> Column:
    """One key for each choice of blocks that may differ: the choice and the bits of all other blocks."""
    blocks = range(64 // BLOCK_BITS)
    keys = []
    for number, open_blocks in enumerate(combinations(blocks, radius)):
        mask = sum(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * b) for b in blocks if b not in open_blocks)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.struct(F.lit(number).cast("byte").alias("choice"), value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints within ``radius`` bits.

    Pairs that the links connect only through others are left out: within a
    shard, each value is linked to values of the tree until all those in reach
    hang together, which keeps the links fewer than the values.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends: list[tuple[np.ndarray, np.ndarray]] = []
            for shard in batch.column(0):
                values = np.asarray(shard.values).view(np.uint64)
                ends += spanning_links(values, radius)
            a = np.concatenate([x for x, _ in ends]) if ends else np.empty(0, np.uint64)
            b = np.concatenate([x for _, x in ends]) if ends else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    distinct = fingerprints.select("fingerprint").distinct()
    keyed = distinct.select("fingerprint", F.explode(_shard_keys(F.col("fingerprint"), radius)).alias("shard"))
    shards = keyed.groupBy("shard").agg(F.collect_list("fingerprint").alias("values")).where(F.size("values") > 1)
    return shards.select("values").mapInArrow(searched, "a long, b long").distinct()


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within ``radius`` that connect what all such links connect, fewer than there are values."""
    if len(values) == 2:
        near = np.bitwise_count(values[0] ^ values[1]) <= radius
        return [(values[:1], values[1:])] if near else []
    order = np.sort(values)
    parent = np.arange(len(order))
    kept = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for near, value in BKTree(values).links(values, radius):
        centre = root(int(np.searchsorted(order, value)))
        for place in np.searchsorted(order, near):
            other = root(int(place))
            if other != centre:
                parent[other] = centre
                kept.append((order[place], value))
    ends = np.array(kept, dtype=np.uint64).reshape(-1, 2)
    return [(ends[:, 0], ends[:, 1])]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over
    links of at most ``max_bits`` differing bits, the document itself
    included. Texts without words share fingerprint 0 and link like any other.
    Repeated rows keep a row each. A row with a null id takes part, but lends
    no group its id. An empty table gives an empty result, and other columns of
    ``docs`` are ignored.
    """
    prints = staged(with_fingerprints(docs, id_col, shingle_words), "fingerprints")
    groups = connected_components(fingerprint_links(prints, max_bits))
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    joined = least.join(groups, least["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    joined = staged(joined, "fingerprint_groups")
    first = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_print = joined.join(first, "component").select(F.col("fingerprint").alias("print"), "component_id")
    return prints.join(by_print, F.col("fingerprint") == F.col("print"), "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group, all columns kept.

    Rows are told apart by their place in a staged copy, so null and repeated
    ids do no harm.
    """
    whole = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    rows = staged(docs.select(whole, F.monotonically_increasing_id().alias("row")), "numbered_documents")
    groups = near_duplicates(rows.select("row", F.col("doc.text").alias("text")), "row", shingle_words, max_bits)
    others = groups.where("row <> component_id").select("row")
    return rows.join(others, "row", "left_anti").select("doc.*")
