"""Run one job from the command line.

    python -m vigilo JOB SOURCE_DIR [--output DIR] [--format parquet|json] [--show N]

SOURCE_DIR holds one Parquet table per topic. Without ``--output`` the first
rows are printed; with it the whole result is written there (the folder must
not exist yet). ``python -m vigilo --list`` prints the job names.

Run the detections and the monitor until stopped:

    python -m vigilo watch SOURCE_DIR --output ROOT [--every "10 seconds"]
    python -m vigilo watch --kafka SERVERS --output ROOT

Messages come from the topic folders under SOURCE_DIR or from Kafka. ROOT keeps
tables, alerts and checkpoints, and starting again with it resumes.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from vigilo.config import MONITORED_TOPICS, PRIVILEGE_TOPIC
from vigilo.plans import batch, hunting, streams
from vigilo.sources.topics import read_kafka, read_topics_stream
from vigilo.streaming import service


def jobs() -> dict:
    """Every job of the batch and streaming plans, by name."""
    found = {}
    for module in (batch, hunting, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vigilo", description="Run a security-event analytics job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder with one Parquet table per topic")
    parser.add_argument("--output", help="folder to write the whole result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--every", default="10 seconds", help="how often watch looks for new messages")
    parser.add_argument("--kafka", metavar="SERVERS", help="let watch read its topics from these Kafka servers")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job == "watch":
        if not args.output or bool(args.source_dir) == bool(args.kafka):
            parser.error("watch needs --output and either a source folder or --kafka")
        spark = SparkSession.builder.appName("vigilo-watch").getOrCreate()
        topics = [*MONITORED_TOPICS, PRIVILEGE_TOPIC]
        records = (
            read_kafka(spark, args.kafka, topics, starting_offsets="earliest") if args.kafka
            else read_topics_stream(spark, args.source_dir, topics)
        )
        service.run(records, args.output, args.every)
        return 0
    if args.job not in available or not args.source_dir:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a source folder")
    spark = SparkSession.builder.appName(f"vigilo-{args.job}").getOrCreate()
    result = available[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
