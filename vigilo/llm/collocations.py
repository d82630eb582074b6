"""Collocations: phrases whose parts occur together far more often than by chance.

Frequent phrases are mined by partitioning, in two passes over shards of text.
First each shard counts all its phrases by hash, and the shards' counts are
added up, which leaves the phrases that can reach the support in the whole
corpus. Then these are counted word by word, and the support decides on exact
counts. Each task adds up the exact counts of all its shards, and there are no
more tasks than cores: a phrase is sent once by a core, not once by a shard.

The hashes take about four bytes for each distinct phrase of a shard, so what
is exchanged grows in proportion to the text, whatever the support. Phrases that
share a hash with others may be counted for nothing, but none is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilo.llm.text import staged

#: Characters that no phrase crosses; blanks and tabs separate words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
SUPPORT = 100
MOST_WORDS = 5
TOP = 2000
#: Text of one shard, which bounds the memory of a task.
SHARD_BYTES = 32 << 20
#: Distinct phrases that a task holds before it sends their counts, which bounds its memory.
HELD_PHRASES = 8 << 20
#: Parts in which the hashes of phrases are added up, by their first bits. The next 32 bits tell phrases apart.
PARTS = 1 << 12
#: Parts in which the first ranking of a language is done.
RANKING_PARTS = 64
_CHUNK = 4 << 20
_BREAK = b"\xff"  # never part of UTF-8 text
_UPPER = bytes(range(65, 91))
_PLAIN = bytes.maketrans(_UPPER + BREAKS + b"\t", _UPPER.lower() + b"\n" * len(BREAKS) + b" ")


class _Shard:
    """The texts of a shard as numbers that stand for words, by language. 0 stands between pieces of text."""

    def __init__(self) -> None:
        self.size = 0
        self._numbers: dict[str, dict[bytes, int]] = {}
        self._parts: dict[str, list[np.ndarray]] = {}

    def add(self, lang: str, texts: list[bytes]) -> None:
        numbers = self._numbers.setdefault(lang, {_BREAK: 0})
        parts = self._parts.setdefault(lang, [])
        data = b"\n".join(texts).translate(_PLAIN)
        self.size += sum(map(len, texts))
        start = 0
        while start < len(data):
            end = data.find(b"\n", start + _CHUNK) + 1 or len(data)
            words = pa.array(data[start:end].replace(b"\n", b" \xff ").split(), pa.binary()).dictionary_encode()
            distinct = [numbers.setdefault(word, len(numbers)) for word in words.dictionary.to_pylist()]
            parts.append(np.array(distinct, np.int32)[words.indices.to_numpy()])
            start = end
        parts.append(np.zeros(1, np.int32))

    def languages(self) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
        """Each language with its distinct words and its texts as numbers of them. The shard is empty afterwards."""
        while self._parts:
            lang, parts = self._parts.popitem()
            yield lang, list(self._numbers.pop(lang)), np.concatenate(parts)


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[_Shard]:
    """The texts of a partition in shards of about ``shard_bytes``."""
    shard = _Shard()
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            texts: dict[str, list[bytes]] = {}
            for text, lang in zip(*(batch.column(c)[first : first + 1000].to_pylist() for c in ("text", "lang")), strict=True):
                texts.setdefault(lang, []).append(text.encode())
            for lang, some in texts.items():
                shard.add(lang, some)
            if shard.size >= shard_bytes:
                yield shard
                shard = _Shard()
    if shard.size:
        yield shard


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first place and the count of each distinct code, and which of them is at each place."""
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    del ordered
    number = np.empty(len(codes), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], np.diff(np.append(np.flatnonzero(new), len(codes))), number


def _word_hashes(lang: str, names: list[bytes]) -> np.ndarray:
    """A hash of each word in its language, 0 for what stands between pieces of text."""
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    hashes = np.array([xxhash.xxh3_64_intdigest(word, seed) | 1 for word in names], np.uint64)
    hashes[0] = 0
    return hashes


def _lengthened(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of phrases with one more word each."""
    hashes = (hashes ^ following) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def _phrase_hashes(hashed: np.ndarray, most_words: int) -> Iterator[np.ndarray]:
    """The hashes of all phrases in a text of hashed words, shorter phrases first."""
    places = np.flatnonzero(hashed).astype(np.int32)
    phrases = _lengthened(np.zeros(1, np.uint64), hashed[places])
    yield phrases
    for length in range(2, most_words + 1):
        followed = np.diff(places) == 1
        places, phrases = places[:-1][followed], phrases[:-1][followed]
        phrases = _lengthened(phrases, hashed[places + length - 1])
        yield phrases


def _split(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct phrases by hash: where each part starts, the bits that tell phrases apart in it, and their counts."""
    keys = phrases >> np.uint64(20)
    keys.sort()
    new = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    counts = np.diff(new, append=len(keys)).astype(np.uint32)
    keys = keys[new]
    return np.searchsorted(keys, np.arange(PARTS + 1, dtype=np.uint64) << np.uint64(32)), keys.astype(np.uint32), counts


def _bits(keys: np.ndarray, slots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The two bits of each phrase in a bitmap of ``slots`` 64-bit slots, as ``(slots, masks)``."""
    for factor in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93):
        part = keys * np.uint64(factor)
        yield (part >> np.uint64(32)).astype(np.int64) % slots, np.uint64(1) << (part >> np.uint64(26) & np.uint64(63))


def _possibly_frequent(texts: DataFrame, total: int, support: int, most_words: int, shard_bytes: int) -> np.ndarray:
    """A bitmap of all phrases whose hash occurs ``support`` times or more. Its size follows their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_bytes):
            hashed = np.concatenate([_word_hashes(lang, names)[words] for lang, names, words in shard.languages()])
            lengths = list(map(_split, _phrase_hashes(hashed, most_words)))
            del hashed
            for first in range(0, PARTS, 256):
                rows = []
                for part in range(first, first + 256):
                    cuts = [(slice(starts[part], starts[part + 1]), keys, counts) for starts, keys, counts in lengths]
                    rows.append((part, b"".join(keys[cut].tobytes() for cut, keys, _ in cuts), b"".join(counts[cut].tobytes() for cut, _, counts in cuts)))
                columns = zip(*(row for row in rows if row[1]), strict=True)
                arrays = [pa.array(column, kind) for column, kind in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=False)]
                if arrays:
                    yield pa.RecordBatch.from_arrays(arrays, names=["part", "keys", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = defaultdict(list)
        for batch in batches:
            for part, keys, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                parts[part].append((keys, counts))
        while parts:
            part, some = parts.popitem()
            keys, counts = (np.frombuffer(b"".join(column), np.uint32).astype(np.uint64) for column in zip(*some, strict=True))
            both = np.sort(keys << np.uint64(32) | counts)
            keys = both >> np.uint64(32)
            new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            frequent = keys[new[np.add.reduceat(both & np.uint64(0xFFFFFFFF), new) >= support]]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([frequent.astype(np.uint32).tobytes()])], names=["part", "keys"])

    counted = texts.mapInArrow(count, "part int, keys binary, counts binary")
    found = counted.repartition(min(1 + total // SHARD_BYTES, PARTS), "part").mapInArrow(add_up, "part int, keys binary").toArrow()
    keys = [np.frombuffer(some, np.uint32) | np.uint64(part << 32) for part, some in zip(*(column.to_pylist() for column in found.columns), strict=True)]
    keys = np.concatenate([np.zeros(0, np.uint64), *keys])
    bitmap = np.zeros(len(keys) // 4 + 1, np.uint64)
    for slots, masks in _bits(keys, len(bitmap)):
        np.bitwise_or.at(bitmap, slots, masks)
    return bitmap


class _Counts:
    """Exact counts of the phrases of a language, added up over shards.

    Words have numbers, and so have the phrases of each length. A phrase is kept
    as the number of the phrase without its last word, and the number of that word.
    """

    def __init__(self, most_words: int) -> None:
        self.words = 0
        self._numbers: dict[bytes, int] = {}
        # For each length: the phrases by number, their counts, and their numbers in the order of the phrases.
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(most_words)]

    def __len__(self) -> int:
        return sum(len(phrases) for phrases, _, _ in self._found)

    def add(self, names: list[bytes], words: np.ndarray, hashes: np.ndarray, bitmap: np.ndarray) -> None:
        """Count the phrases of a shard that are in ``bitmap``.

        A phrase is looked at only where both phrases that are one word shorter are in it.
        """
        places = np.flatnonzero(words).astype(np.int32)
        self.words += len(places)
        numbers = np.zeros(len(names), np.int64)
        before, phrases = np.zeros(len(places), np.int64), np.zeros(len(places), np.uint64)
        for length in range(1, len(self._found) + 1):
            if length > 1:
                followed = np.diff(places) == 1
                places, before, phrases = places[:-1][followed], before[:-1][followed], phrases[:-1][followed]
            last = words[places + length - 1]
            phrases = _lengthened(phrases, hashes[last])
            found = [bitmap[slots] & masks != 0 for slots, masks in _bits(phrases >> np.uint64(20), len(bitmap))]
            known = np.flatnonzero(found[0] & found[1])
            places, phrases, last = places[known], phrases[known], last[known]
            if length == 1:
                for word in np.unique(last).tolist():
                    numbers[word] = self._numbers.setdefault(names[word], len(self._numbers))
            before = self._add(length, before[known] << 32 | numbers[last])

    def _add(self, length: int, codes: np.ndarray) -> np.ndarray:
        """Count phrases of one length, and give the number of each."""
        first, added, which = _distinct(codes)
        codes = codes[first]
        phrases, counts, order = self._found[length - 1]
        at = np.searchsorted(phrases, codes, sorter=order)
        numbers = np.append(order, -1)[at]
        new = np.flatnonzero(np.append(phrases, -1)[numbers] != codes)
        numbers[new] = len(phrases) + np.arange(len(new))
        counts = np.append(counts, np.zeros(len(new), np.int64))
        counts[numbers] += added
        self._found[length - 1] = np.append(phrases, codes[new]), counts, np.insert(order, at[new], numbers[new])
        return numbers[which]

    def counts(self) -> Iterator[tuple[int, list[str], np.ndarray]]:
        """``(words in a phrase, phrases, counts)``, some phrases at a time."""
        names = list(self._numbers)
        for length, (_, counts, _) in enumerate(self._found, 1):
            for first in range(0, len(counts), 50_000):
                some, words = np.arange(first, min(first + 50_000, len(counts))), []
                for phrases, _, _ in reversed(self._found[:length]):
                    words.append(phrases[some] & 0xFFFFFFFF)
                    some = phrases[some] >> 32
                texts = [b" ".join([names[word] for word in phrase]).decode() for phrase in np.stack(words[::-1], 1).tolist()]
                yield length, texts, counts[first : first + 50_000]


def _exact_counts(texts: DataFrame, bitmap: Broadcast[np.ndarray], most_words: int, shard_bytes: int, held_phrases: int = HELD_PHRASES) -> DataFrame:
    """``(lang, phrase, n_words, n)``: the counts of the phrases in ``bitmap``, and of all words, in the texts of each task."""

    def rows(lang: str, length: int, phrases: list[str | None], counts: np.ndarray | list[int]) -> pa.RecordBatch:
        same = [pa.array([value] * len(phrases), kind) for value, kind in ((lang, pa.string()), (length, pa.int32()))]
        return pa.RecordBatch.from_arrays([same[0], pa.array(phrases, pa.string()), same[1], pa.array(counts, pa.int64())], names=["lang", "phrase", "n_words", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, _Counts] = {}

        def sent() -> Iterator[pa.RecordBatch]:
            while held:
                lang, found = held.popitem()
                yield rows(lang, 0, [None], [found.words])
                for some in found.counts():
                    yield rows(lang, *some)

        for shard in _shards(batches, shard_bytes):
            for lang, names, words in shard.languages():
                held.setdefault(lang, _Counts(most_words)).add(names, words, _word_hashes(lang, names), bitmap.value)
            if sum(map(len, held.values())) >= held_phrases:
                yield from sent()
        yield from sent()

    return texts.mapInArrow(count, "lang string, phrase string, n_words int, n long")


def frequent_phrases(
    docs: DataFrame, support: int = SUPPORT, most_words: int = MOST_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """``(lang, phrase, n_words, n)``: how often each phrase with ``support`` or more occurrences is in ``docs`` (``text``, ``lang``).

    Each language also has a row with a null phrase and the number of all its words.
    """
    texts = docs.select(docs["text"], F.coalesce(docs["lang"], F.lit("und")).alias("lang")).where("text <> ''")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    shards, context = -(-total // shard_bytes), docs.sparkSession.sparkContext
    bitmap = context.broadcast(_possibly_frequent(texts.coalesce(shards), total, support, most_words, shard_bytes))
    # Counts are added up over shards here, so smaller ones save memory and send no more.
    counted = _exact_counts(texts.coalesce(min(shards, context.defaultParallelism)), bitmap, most_words, -(-shard_bytes // 4))
    return counted.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= support))


def score(phrases: DataFrame, inside_percent: int = 100) -> DataFrame:
    """Scores for the phrases of two or more words in ``phrases``, the result of ``frequent_phrases``.

    Gives ``lang, phrase, a, l, r, n, score``: the phrase's count, those of its
    two parts, all words of the language, and ``1000 * a * n / (l * r)`` without
    its fraction. The cut with the lowest score counts, of equal ones that after
    the fewest words. A phrase is left out if one that contains it occurs at
    least ``inside_percent`` percent as often.
    """
    counts = phrases.where("phrase IS NOT NULL")
    longer = counts.where("n_words > 2").select(
        "lang", F.col("n").alias("outer_n"),
        F.expr("explode(array(substring_index(phrase, ' ', n_words - 1), substring(phrase, instr(phrase, ' ') + 1))) AS phrase"),
    )
    # The least frequent phrase around another is no more frequent than those between the two, so one word more is enough.
    around = longer.groupBy("lang", "phrase").agg(F.max("outer_n").alias("outer_n"))
    whole = counts.where("n_words > 1").join(around, ["lang", "phrase"], "left")
    whole = whole.where(F.col("outer_n").isNull() | (100 * F.col("outer_n") < inside_percent * F.col("n")))
    cuts = whole.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("part_n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("part").alias("right"), F.col("part_n").alias("r")), ["lang", "right"])
    cuts = cuts.join(phrases.where("phrase IS NULL").select("lang", "n"), "lang")
    # Products of counts may pass 64 bits, the quotient does not.
    exact = F.expr("(CAST(1000 * a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(19, 0))) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    lowest = F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def top_collocations(
    docs: DataFrame, support: int = SUPPORT, most_words: int = MOST_WORDS, top: int = TOP, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (``text``, ``lang``) by score: ``lang, rank, phrase, a, l, r, n, score``.

    Phrases have 2 to ``most_words`` words and ``support`` or more occurrences,
    overlapping ones included, and do not cross punctuation or line ends. A-Z
    count as lower case. Of equal scores the more frequent phrase comes first,
    then the first by its bytes. A null language is ``und``, null and empty
    texts have no words, repeated rows count repeatedly, and a language
    without frequent phrases has no rows.
    """
    scored = score(staged(frequent_phrases(docs, support, most_words, shard_bytes), "frequent_phrases"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # Ranked in parts first, so that no task sorts all phrases of a common language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    near = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return near.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
