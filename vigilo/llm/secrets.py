"""Secret scans: credentials in text, told apart by who else has them.

Candidates are found by pattern. Their values are then counted over the whole
corpus, by distinct repository and owner. A value that many owners have is a
copied example; one that few have looks live. A live one in many repositories of
its owner is reused, so it has to be replaced in all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilo.llm.text import staged

#: ``(kind, pattern, group of the value, least length of the value)``. The first three stand on
#: their own; ``opaque`` strings count only while few owners have them.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("opaque", r"(?<![A-Za-z0-9_-])(?=[a-z_-]*[A-Z0-9])(?=[A-Z0-9_-]*[a-z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{24,}", 0, 24),
]
BASE_KINDS = ("assign", "access", "hex")
#: A value that so many owners have is an example.
EXAMPLE_OWNERS = 3
#: A live value in so many repositories is reused.
REUSED_REPOS = 3
SPAN = "struct<start:int,kind:int,end:int,key:bigint>"


def _spans_of(text: Column, kind: int) -> Column:
    """Spans of one kind: where each match starts and ends in characters, and a hash of its value."""
    _, pattern, group, least = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)  # the text before each match, and after the last

    def add(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(part["value"]).alias("key"))
        spans = F.when(F.length(part["value"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    parts = F.arrays_zip(found.alias("found"), values.alias("value"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap"))
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("end"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)


def find_spans(text: Column) -> Column:
    """All candidate spans of a text, by start, then kind. An opaque string that another kind covers is left out."""
    text = F.coalesce(text, F.lit(""))
    base = F.concat(*(_spans_of(text, k) for k in range(len(BASE_KINDS))))
    opaque = F.filter(
        _spans_of(text, len(BASE_KINDS)),
        lambda o: ~F.exists(base, lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])),
    )
    return F.array_sort(F.concat(base, opaque))


def common_values(spans: DataFrame) -> DataFrame:
    """``key, is_example`` of the values that at least ``EXAMPLE_OWNERS`` owners or ``REUSED_REPOS`` repositories have.

    ``spans`` has ``owner``, ``repo`` and an array ``spans`` per row. A value
    is counted once per repository, then once per owner, so one that fills a
    hot owner is summed up before it moves.
    """
    seen = spans.select("owner", "repo", F.explode("spans.key").alias("key")).distinct()
    by_owner = seen.groupBy("key", "owner").agg(F.count("*").alias("repos"))
    owners = by_owner.groupBy("key").agg(F.count("*").alias("owners"), F.sum("repos").alias("repos"))
    is_example = F.col("owners") >= EXAMPLE_OWNERS
    return owners.where(is_example | (F.col("repos") >= REUSED_REPOS)).select("key", is_example.alias("is_example"))


def _judged(found: DataFrame) -> DataFrame:
    """``found`` with ``examples`` and ``reused``, the keys among its ``spans`` that are so; ``row`` names each row."""
    common = common_values(found).select(F.col("key").alias("common"), "is_example")
    keys = found.select("row", F.explode(F.array_distinct("spans.key")).alias("key"))
    lists = [F.collect_list(F.when(test, F.col("key"))).alias(name) for name, test in (("examples", F.col("is_example")), ("reused", ~F.col("is_example")))]
    by_row = keys.join(common, F.col("key") == F.col("common")).groupBy(F.col("row").alias("of_row")).agg(*lists)
    joined = found.join(by_row, F.col("row") == F.col("of_row"), "left").drop("of_row")
    joined = joined.withColumns({name: F.coalesce(name, F.array().cast("array<bigint>")) for name in ("examples", "reused")})
    opaque = len(BASE_KINDS)
    kept = F.filter("spans", lambda s: (s["kind"] < opaque) | ~F.array_contains(F.col("examples"), s["key"]))
    return joined.withColumn("spans", kept)


def scan(docs: DataFrame, owner_col: str = "source", repo_col: str = "doc_id") -> DataFrame:
    """``(doc_id, spans, examples, reused)`` for every row of ``docs``.

    ``spans`` has ``start``, ``kind`` (its place in ``KINDS``), ``end`` and
    ``key`` (a hash of the value) of each finding; ``examples`` has the keys
    that are widely copied, and ``reused`` those of live values in several repositories. Offsets count characters, ends exclusive. A null
    text is an empty one. Null owners are one owner. Repeated rows keep a row
    each but count once, and an empty table gives an empty result.
    """
    found = docs.select(
        docs["doc_id"], docs[owner_col].alias("owner"), docs[repo_col].alias("repo"),
        find_spans(docs["text"]).alias("spans"), F.monotonically_increasing_id().alias("row"),
    )
    return _judged(staged(found, "secret_spans")).select("doc_id", "spans", "examples", "reused")


def redact(docs: DataFrame, owner_col: str = "source", repo_col: str = "doc_id") -> DataFrame:
    """``docs`` with every finding replaced in ``text``: ``[secret]`` if it looks live, ``[example]`` if widely copied.

    Only rows with findings are moved or rewritten; all columns and all rows stay.
    """
    spans = find_spans(docs["text"])
    clean = docs.where(F.size(spans) == 0)
    found = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs[owner_col].alias("owner"), docs[repo_col].alias("repo"),
        spans.alias("spans"), F.monotonically_increasing_id().alias("row"),
    ).where(F.size("spans") > 0)
    judged = _judged(staged(found, "secret_documents"))
    text = F.col("doc.text")

    def cut(state: Column, span: Column) -> Column:
        mark = F.when(F.array_contains(F.col("examples"), span["key"]), F.lit("[example]")).otherwise(F.lit("[secret]"))
        before = F.substring(text, state["end"] + 1, span["start"] - state["end"])
        out = F.when(span["start"] >= state["end"], F.concat(state["out"], before, mark)).otherwise(state["out"])
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), out.alias("out"))

    redacted = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit("").alias("out")), cut,
        lambda state: F.concat(state["out"], F.substring(text, state["end"] + 1, F.length(text))),
    )
    return clean.unionByName(judged.select(F.col("doc").withField("text", redacted).alias("doc")).select("doc.*"))
