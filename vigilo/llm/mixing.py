"""Mixing sources to target weights, by temperature.

Every source's share of the words is raised to one exponent between 0 (all
sources alike) and 1 (as they are). The exponent is searched for, so that the
mix reaches a given entropy or repeats no source more than a given number of
times. Sources are then replayed in permuted epochs until each has its weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from vigilo.llm.text import staged, words

MAX_REPEATS = 2.0
BLOCKS = 64
#: A source's last, partial epoch is cut at one of so many places of its permutation.
CUTS = 1 << 16
#: Sources whose plan is small enough to broadcast; with more, the join shuffles.
BROADCAST_SOURCES = 100_000
CANDIDATES = 32
PASSES = 5


def _place(row_hash: Column) -> Column:
    """A hash as a place from 0 to ``CUTS`` - 1."""
    return F.pmod(F.shiftright(row_hash, 16), F.lit(CUTS)).cast("int")


def find_exponent(shares: DataFrame, target_entropy: float | None = None, max_repeats: float = MAX_REPEATS) -> float:
    """The exponent that meets the target, by repeated section of [0, 1].

    ``shares`` has one positive ``share`` per source, summing to 1. With
    ``target_entropy`` (nats) it is the largest exponent whose mix has at least
    that entropy, or 0 if even equal weights have less. Otherwise it is the
    smallest one that replays no source over ``max_repeats`` times while the
    least replayed source is seen once.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        width = (high - low) / CANDIDATES
        tried = F.explode(F.array(*(F.lit(low + width * k) for k in range(CANDIDATES + 1)))).alias("exponent")
        raised = shares.select("share", tried).withColumn("raised", F.pow("share", "exponent"))
        sums = raised.groupBy("exponent").agg(
            F.sum("raised").alias("total"), F.sum(F.col("raised") * F.log("raised")).alias("spread"),
            F.max(F.col("raised") / F.col("share")).alias("most"), F.min(F.col("raised") / F.col("share")).alias("least"),
        ).orderBy("exponent").collect()
        if not sums:
            return 1.0
        # Entropy falls and repetition falls as the exponent rises, so either test holds up to one exponent.
        if target_entropy is None:
            flat = [(s.exponent, s.most / s.least > max_repeats) for s in sums]
        else:
            flat = [(s.exponent, _entropy(s) >= target_entropy) for s in sums]
        held = [e for e, ok in flat if ok]
        if not held:
            return low
        if len(held) == len(flat):
            return high
        low, high = max(held), min(e for e, ok in flat if not ok)
    return low if target_entropy is not None else high


def _entropy(sums: Row) -> float:
    return math.log(sums.total) - sums.spread / sums.total


def mix(docs: DataFrame, target_entropy: float | None = None, max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` in the mix: one row for each time a document is seen.

    Adds ``mix_epoch`` (0 for the first pass over its source) and ``mix_block``
    (0 to ``BLOCKS`` - 1). Each block is a random part of every source, in the
    target weights; read the blocks in order. The budget is the smallest that
    shows every document at least once: the source with the most words for its
    weight is seen once, others more often. A source's last epoch is cut where
    its budget ends, to one part in ``CUTS``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a null source is a source
    of its own. Documents without words are seen in whole epochs only. Repeated
    rows are mixed alike, an empty table stays empty, and a column of ``docs``
    that has the name of an added one is replaced.
    """
    row_hash = F.xxhash64(F.lit(seed), docs["doc_id"])
    sizes = docs.select(docs["source"].alias("source"), _place(row_hash).alias("place"), F.size(words(docs["text"])).alias("n"))
    by_place = staged(sizes.groupBy("source", "place").agg(F.sum("n").cast("double").alias("n")), "mix_places")
    sources = by_place.groupBy("source").agg(F.sum("n").alias("n"))
    total = sources.agg(F.coalesce(F.sum("n"), F.lit(0.0))).first()[0]
    shares = staged(sources.where("n > 0").withColumn("share", F.col("n") / F.lit(total or 1.0)), "mix_shares")
    exponent = find_exponent(shares, target_entropy, max_repeats)
    wanted = shares.withColumn("repeats", F.pow("share", F.lit(exponent - 1.0)))
    least = wanted.agg(F.min("repeats")).first()[0] or 1.0
    wanted = wanted.select("source", (F.round(F.col("repeats") / F.lit(least), 9)).alias("repeats"))

    # How far into the permutation the last epoch goes, from running sums over at most CUTS places.
    ordered = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = by_place.withColumn("so_far", F.sum("n").over(ordered))
    named = wanted.select(F.col("source").alias("wanted_source"), "repeats")
    inside = running.join(named, F.col("source").eqNullSafe(F.col("wanted_source"))).join(
        shares.select(F.col("source").alias("sized_source"), F.col("n").alias("all_n")), F.col("source").eqNullSafe(F.col("sized_source"))
    )
    cut = F.max(F.when(F.col("so_far") <= (F.col("repeats") - F.floor("repeats")) * F.col("all_n"), F.col("place") + 1))
    plan = staged(
        inside.groupBy("source", "repeats").agg(F.coalesce(cut, F.lit(0)).alias("cut"))
        .select(F.struct("source", F.floor("repeats").cast("int").alias("whole"), "cut").alias("mix_plan")), "mix_plan",
    )
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    kept = [c for c in docs.columns if c not in ("mix_epoch", "mix_block")]
    rows = docs.select(F.struct(*(docs[c] for c in kept)).alias("doc"), row_hash.alias("hash"))
    rows = rows.join(plan, F.col("doc.source").eqNullSafe(F.col("mix_plan.source")), "left").select(
        "doc", "hash", F.coalesce("mix_plan.whole", F.lit(1)).alias("whole"), F.coalesce("mix_plan.cut", F.lit(0)).alias("cut")
    )
    last = F.col("whole") - F.when(_place(F.col("hash")) < F.col("cut"), 0).otherwise(1)
    seen = rows.select("*", F.explode(F.sequence(F.lit(0), last)).alias("epoch"))
    # Whole epochs have a permutation each; the partial one follows the places it was cut by.
    place = F.when(F.col("epoch") < F.col("whole"), _place(F.xxhash64("hash", "epoch"))).otherwise(_place(F.col("hash")))
    part = (F.col("epoch") * CUTS + place) / (F.col("whole") * CUTS + F.col("cut"))
    return seen.select("doc.*", F.col("epoch").alias("mix_epoch"), F.floor(part * BLOCKS).cast("int").alias("mix_block"))
