"""Command line: refresh the keyed lookups, or run the report job on all or on new feed files.

    python -m playlytics refresh-lookups --loads <folder> --store <folder> [--lookup <name>=<value fields> ...]
    python -m playlytics report-run --web <folder> --mobile <folder> --store <folder> --out <folder> [--corrected]
    python -m playlytics incremental-run --web <folder> --mobile <folder> --store <folder> --out <folder> [--corrected]
    python -m playlytics retry-failed --out <folder>
    python -m playlytics load-table --table <name> --columns <family,name,...> --files <folder> --store <folder>

``refresh-lookups`` reads lookup load files laid out as
``<loads>/lookup=<name>/load_id=<n>/*.txt`` and merges them into the keyed
tables under ``--store`` (created when absent); ``--lookup`` names other lookups
than the four known ones, with one or two value fields each.  With ``--plays`` it also
brings the plays that incremental runs stored under that folder up to date, and prints how
many changed.  ``load-table`` loads a table of any name whose cells the column spec
names, from ``<files>/load_id=<n>/*``.  ``report-run`` reads the web
XML and mobile text files, enriches them against the keyed tables and writes
the export and the five reports under ``<out>/<run stamp>/reports``; it
prints one line per output and exits non-zero if any output failed.
``incremental-run`` takes only files that landed since its last call with the
same ``--out``: it adds their plays to ``<out>/store`` and writes their reports
under ``<out>/runs/run=<n>/reports``.  Every output is logged with the reason of a
failure in the folder ``run_log`` beside them; ``retry-failed`` takes the folder that
holds it, writes the failed outputs once more and leaves the others untouched.

All need ``spark.checkpoint.dir`` to name a folder every executor can reach
(pass it with ``--conf`` to ``spark-submit``, or set it in the cluster's
defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from playlytics.plans.backfill import backfill_plays
from playlytics.plans.batch import batch_report_run
from playlytics.plans.named_lookups import load_named_lookup
from playlytics.plans.run_log import log_attempt, open_failures, read_run_log, retry_failed
from playlytics.plans.stores import current_lookups_from_store, refresh_lookups
from playlytics.plans.workspace import new_run_stamp, shared_dir
from playlytics.profile import CORRECTED, FAITHFUL
from playlytics.sources.files import LOOKUP_VALUE_FIELDS, read_lookup_files
from playlytics.streaming.jobs import STORE_SCHEMA, run_incremental_file_reports


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playlytics", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh-lookups", help="merge lookup load files into the keyed tables")
    refresh.add_argument("--loads", required=True)
    refresh.add_argument("--store", required=True)
    refresh.add_argument("--lookup", action="append", metavar="NAME=FIELDS", help="a lookup and its number of value fields")
    refresh.add_argument("--plays", help="the --out folder of incremental runs whose plays to bring up to date")
    refresh.add_argument("--corrected", action="store_true", help="these plays are in one time unit")
    table = sub.add_parser("load-table", help="load a lookup table of any name")
    for option in ("--table", "--columns", "--files", "--store"):
        table.add_argument(option, required=True)
    for command, files in (("report-run", "the feed files"), ("incremental-run", "newly landed feed files")):
        run = sub.add_parser(command, help=f"enrich {files} and write the export and five reports")
        run.add_argument("--web", required=True)
        run.add_argument("--mobile", required=True)
        run.add_argument("--store", required=True)
        run.add_argument("--out", required=True)
        run.add_argument("--corrected", action="store_true", help="one time unit and no lines lost to a blank last field")
    retry = sub.add_parser("retry-failed", help="write the failed outputs of earlier runs once more")
    retry.add_argument("--out", required=True)
    return parser


def _report_failures(failed: DataFrame) -> int:
    """Name every output that is still missing; the exit code."""
    rows = failed.orderBy("run", "output").collect()
    for row in rows:
        print(f"run {row['run']}: {row['output']} failed: {row['reason']}", file=sys.stderr)
    return 1 if rows else 0


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"playlytics {args.command}").getOrCreate()
    shared_dir(spark)  # fail early when no shared folder is configured
    if args.command == "load-table":
        cells = load_named_lookup(spark, args.store, args.table, args.columns, args.files)
        print(f"{args.table}\t{cells.select('stored_key').distinct().count()} keys")
        return 0
    if args.command == "refresh-lookups":
        before = current_lookups_from_store(spark, args.store) if args.plays else None
        named = {name: int(fields) for name, fields in (entry.split("=", 1) for entry in args.lookup or ())}
        spec = named or LOOKUP_VALUE_FIELDS
        tables = refresh_lookups(spark, args.store, read_lookup_files(spark, args.loads, spec), spec)
        for row in tables.groupBy("lookup").count().orderBy("lookup").collect():
            print(f"{row['lookup']}\t{row['count']} keys")
        if args.plays:
            store, after = f"{args.plays.rstrip('/')}/store", current_lookups_from_store(spark, args.store)
            plays = spark.read.schema(STORE_SCHEMA).parquet(store)
            changes = backfill_plays(plays, store, "run", before, after, CORRECTED if args.corrected else FAITHFUL)
            print(f"plays that changed\t{changes.count()}")
        return 0
    out = args.out.rstrip("/")
    if args.command == "retry-failed":
        return _report_failures(retry_failed(spark, f"{out}/run_log"))
    profile = CORRECTED if args.corrected else FAITHFUL
    lookups = current_lookups_from_store(spark, args.store)
    if args.command == "incremental-run":
        plays = run_incremental_file_reports(spark, args.web, args.mobile, lookups, out, profile)
        print(f"plays in the store\t{plays.count()}")
        return _report_failures(open_failures(read_run_log(spark, f"{out}/run_log")))
    stamp = new_run_stamp()
    run_dir = f"{out}/{stamp}"
    result = batch_report_run(spark, args.web, args.mobile, lookups, run_dir, stamp, profile)
    log_attempt(result, f"{run_dir}/run_log", int(stamp), f"{run_dir}/enriched_plays")
    for row in result.feed_counts.collect():
        print(f"plays kept from {row['source']}\t{row['n_rows']}")
    for row in result.status.collect():
        print(f"{row['output']}_{stamp}\t{row['status']}\t{row['row_count']}")
    return _report_failures(open_failures(read_run_log(spark, f"{run_dir}/run_log")))


if __name__ == "__main__":
    sys.exit(main())
