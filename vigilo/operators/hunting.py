"""Threat hunting: what no single event and no fixed rule shows.

Order in time is followed per host or account. A busy one is cut into slots of
time, and only one row per slot passes from slot to slot, so that no task sorts
all of its events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.operators.detections import brute_force_alerts, failed_login_windows
from vigilo.operators.incidents import SLOT_SECONDS, count_following
from vigilo.plans.workspace import written

HOUR = 3600
CHAIN_HOURS = 24
#: Signals of one host this far apart or closer belong to one case.
CASE_GAP_SECONDS = 600
#: A word of a command line varies if its place has more than this many words and fewer than this percentage of starts have it.
TEMPLATE_WORDS = 20
TEMPLATE_PERCENT = 10
VARIABLE_WORD = "<*>"


def _slot(time: Column | str, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000))


def with_next_event(rows: DataFrame, at: str, events: DataFrame, name: str) -> DataFrame:
    """``rows`` (with ``host`` and the time ``at``) and, as ``name``, the earliest of ``events`` on the host from then on.

    ``events`` has ``host`` and ``event``, a struct that starts with its time. A row without a later event gets null.
    """
    asked = rows.select("host", F.col(at).alias("at"), F.struct(*rows.columns).alias("row"))
    seen = events.select("host", F.col("event")[events.schema["event"].dataType.names[0]].alias("at"), "event")
    both = asked.unionByName(seen, allowMissingColumns=True).withColumn("slot", _slot("at", HOUR))
    both = written(both.where("host IS NOT NULL AND at IS NOT NULL"), "hosts_in_order")
    backwards = Window.partitionBy("host", "slot").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later_slots = Window.partitionBy("host").orderBy(F.col("slot").desc()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = both.groupBy("host", "slot").agg(F.min("event").alias("first")).select("host", "slot", F.min("first").over(later_slots).alias("later"))
    found = both.withColumn("next", F.min("event").over(backwards)).where("row IS NOT NULL").join(firsts, ["host", "slot"])
    return found.select("row.*", F.coalesce("next", "later").alias(name))


def attack_chains(logons: DataFrame, privileges: DataFrame, accounts: DataFrame, services: DataFrame, hours: int = CHAIN_HOURS) -> DataFrame:
    """Each logon (``host``, ``rdp_time``) followed in order by a privilege, a new account and a service on its host.

    The other tables have ``host`` and ``at``. Every stage is the earliest event
    from the stage before it on, up to ``hours`` after the logon. A missing
    stage and all after it are null, and a logon without privileges gives no row.
    """
    def event(rows: DataFrame, *then: str) -> DataFrame:
        return rows.select("host", F.struct("at", *then).alias("event"))

    accounts = with_next_event(accounts.distinct(), "at", event(services.distinct()), "service")
    privileges = with_next_event(privileges.distinct(), "at", event(accounts, "service"), "account")
    chains = with_next_event(logons, "rdp_time", event(privileges, "account"), "privilege")
    stages = {"privilege_time": "privilege.at", "account_time": "privilege.account.at", "service_time": "privilege.account.service.at"}
    end = F.col("rdp_time") + F.make_dt_interval(hours=F.lit(hours))
    in_time = [F.when(F.col(path) <= end, F.col(path)).alias(name) for name, path in stages.items()]
    return chains.select(*logons.columns, *in_time).where("privilege_time IS NOT NULL")


def impossible_travel(logins: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Logins from another country than the account's login right before, at most ``within_seconds`` earlier.

    ``logins`` has successful logins: ``account, country, partition, offset,
    src_ip, geo, event_time``. Countries are compared by ``country``, and ``geo``
    is passed on. An account's logins are ordered by time, partition and offset.
    """
    columns = ["event_time", "partition", "offset", "src_ip", "geo", "country"]
    placed = logins.select("account", _slot("event_time", within_seconds).alias("slot"), F.struct(*columns).alias("login"))
    # The login right before one is in its own slot, or the last of the slot before, or too long ago.
    carried = placed.groupBy("account", "slot").agg(F.max("login").alias("login")).withColumn("slot", F.col("slot") + 1)
    rows = placed.withColumn("own", F.lit(True)).unionByName(carried.withColumn("own", F.lit(False)))
    in_order = Window.partitionBy("account", "slot").orderBy("login")
    pairs = rows.withColumn("previous", F.lag("login").over(in_order)).where("own AND login.country <> previous.country")
    gap = F.unix_micros("login.event_time") - F.unix_micros("previous.event_time")
    return pairs.where(gap <= within_seconds * 1_000_000).select(
        "account", "login.partition", "login.offset", "login.src_ip", "login.geo", "login.event_time",
        F.col("previous.src_ip").alias("previous_src_ip"), F.col("previous.geo").alias("previous_geo"),
        F.col("previous.event_time").alias("previous_time"),
    )


def failures_in_attacks(failed: DataFrame) -> DataFrame:
    """The rows of ``failed`` (``src_ip``, ``event_time``) that lie in a brute-force alert's window of their address."""
    alerts = brute_force_alerts(failed_login_windows(failed))
    covered = F.explode(F.sequence(_slot("start_time", SLOT_SECONDS), _slot("end_time", SLOT_SECONDS) - 1))
    slots = alerts.select(F.col("src_ip").alias("alert_ip"), covered.alias("slot")).distinct()
    inside = F.col("src_ip").eqNullSafe(F.col("alert_ip")) & (_slot("event_time", SLOT_SECONDS) == F.col("slot"))
    return failed.join(slots, inside, "left_semi")


def correlation_signals(logons: DataFrame, privileges: DataFrame) -> DataFrame:
    """``host, at, n``: privilege events and how many remote-desktop logons led to them, counted without building pairs.

    Logons before an event are counted like events after a logon, with time running backwards.
    """
    def back(time: str) -> Column:
        return F.timestamp_micros(-F.unix_micros(time))

    starts = privileges.select("ComputerName", back("priv_time").alias("rdp_time"))
    earlier = logons.select("ComputerName", back("rdp_time").alias("event_time"), F.lit("n").alias("kind"))
    counted = count_following(starts, earlier, ["ComputerName", "rdp_time"], ["n"]).where("n > 0")
    return counted.select(F.col("ComputerName").alias("host"), back("rdp_time").alias("at"), "n")


def alert_cases(signals: DataFrame, kinds: Sequence[str], gap_seconds: int = CASE_GAP_SECONDS) -> DataFrame:
    """Signals (``host, at, kind, n, critical``) of one host merged while each comes at most ``gap_seconds`` after the last.

    Gives ``host, first_time, last_time``, a count for each of ``kinds`` and the
    ``severity``, critical if any signal is. Signals in one slot as long as the
    gap always belong together, so only slots are put in order.
    """
    known = signals.where("host IS NOT NULL AND at IS NOT NULL").withColumn("slot", _slot("at", gap_seconds))
    counts = [F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(f"{kind}_count") for kind in kinds]
    slots = known.groupBy("host", "slot").agg(
        F.min("at").alias("first_time"), F.max("at").alias("last_time"), F.bool_or("critical").alias("critical"), *counts
    )
    in_order = Window.partitionBy("host").orderBy("slot")
    apart = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(in_order)) > gap_seconds * 1_000_000
    cases = slots.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("case", F.sum("starts").over(in_order))
    names = [f"{kind}_count" for kind in kinds]
    merged = cases.groupBy("host", "case").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), *[F.sum(c).alias(c) for c in names],
        F.when(F.bool_or("critical"), "critical").otherwise("high").alias("severity"),
    )
    return merged.drop("case")


def command_templates(starts: DataFrame) -> DataFrame:
    """Command lines of each program with their variable words masked, and how often, where and when each template ran.

    ``starts`` has ``program, command, host, event_time``. A word is masked if its
    place has more than ``TEMPLATE_WORDS`` different words over all starts of the
    program and fewer than ``TEMPLATE_PERCENT`` percent of these have it there.
    """
    words = F.array_remove(F.split(F.coalesce("command", F.lit("")), r"[ \t\r\n]+"), "")
    starts = written(starts.select("program", words.alias("words"), "host", "event_time"), "process_words")
    lines = starts.groupBy("program", "words").agg(F.count("*").alias("n"))
    totals = lines.groupBy("program").agg(F.sum("n").alias("total"))
    placed = lines.select("program", "n", F.posexplode("words").alias("place", "word")).groupBy("program", "place", "word").agg(F.sum("n").alias("n"))
    common = F.col("n") * 100 >= F.col("total") * TEMPLATE_PERCENT
    # Of a place with many words few are common, of the others all are kept, so the lists stay short.
    variety = placed.groupBy("program", "place").agg(F.count("*").alias("variety"))
    kept = placed.join(variety, ["program", "place"]).join(totals, "program").where(common | (F.col("variety") <= TEMPLATE_WORDS))
    by_place = kept.groupBy("program", "place").agg(F.collect_list("word").alias("kept"))
    rules = by_place.groupBy("program").agg(F.map_from_entries(F.collect_list(F.struct("place", "kept"))).alias("kept"))

    def masked(word: Column, place: Column) -> Column:
        return F.when(F.array_contains(F.coalesce(F.col("kept")[place], F.array().cast("array<string>")), word), word).otherwise(VARIABLE_WORD)

    template = F.array_join(F.transform("words", masked), " ").alias("template")
    known = lines.join(rules, "program", "left").select("program", "words", template)
    per_host = starts.groupBy("program", "words", "host").agg(
        F.count("*").alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    by_host = per_host.join(known, ["program", "words"]).groupBy("program", "template", "host").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return by_host.groupBy("program", "template").agg(
        F.sum("n").alias("start_count"), F.count("host").alias("host_count"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )


def login_anomalies(logins: DataFrame, traits: Sequence[str]) -> DataFrame:
    """``logins`` with how unusual each is for its ``account``: ``logins``, ``score`` and ``most_unusual``.

    For each of ``traits`` the score adds the bits of surprise at its value,
    ``log2(logins / (times - 0.5))``, where ``times`` is how many of the
    account's logins have it. A value seen once is thus the more telling the
    more logins the account has. A missing value is a value of its own.
    """
    logins = written(logins, "account_logins")
    habits = logins.groupBy("account", *traits).agg(F.count("*").alias("n"))
    scored = habits.join(habits.groupBy("account").agg(F.sum("n").alias("logins")), "account")
    for trait in traits:
        times = habits.groupBy(F.col("account").alias("who"), F.col(trait).alias("value")).agg(F.sum("n").alias("times"))
        same = (F.col("account") == F.col("who")) & F.col(trait).eqNullSafe(F.col("value"))
        surprise = F.log2(F.col("logins") / (F.col("times") - 0.5))
        scored = scored.join(times, same).withColumn(f"_{trait}", surprise).drop("who", "value", "times")
    parts = [F.struct(F.col(f"_{trait}").alias("bits"), F.lit(-k).alias("turn"), F.lit(trait).alias("trait")) for k, trait in enumerate(traits)]
    total = sum((F.col(f"_{trait}") for trait in traits[1:]), F.col(f"_{traits[0]}"))
    scored = scored.select(
        F.struct("account", *traits).alias("habit"), "logins", F.round(total, 3).alias("score"), F.array_max(F.array(*parts))["trait"].alias("most_unusual")
    )
    same = [F.col(c).eqNullSafe(F.col(f"habit.{c}")) for c in ("account", *traits)]
    return logins.join(scored, same).drop("habit")
