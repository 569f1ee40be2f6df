"""Command-line jobs, for ``spark-submit`` or ``python -m flatload``.

    python -m flatload extract --source SNAPSHOT --target FOLDER
    python -m flatload ingest  --staged FOLDER   --target FOLDER
    python -m flatload migrate --source SNAPSHOT --staging FOLDER --target FOLDER
    python -m flatload reload  --source SNAPSHOT --target FOLDER
    python -m flatload restart --source SNAPSHOT --target FOLDER --run NAME
    python -m flatload incremental --source SNAPSHOT --target FOLDER --since TIME
    python -m flatload reconcile   --source SNAPSHOT --target FOLDER
    python -m flatload repair      --source SNAPSHOT --target FOLDER [--loaded FOLDER]
    python -m flatload rollback    --target FOLDER --version NUMBER

``--source`` is a Parquet snapshot of the nested order table; ``--staged``
holds one folder of delimited files per target table; targets are Parquet
folders, one per table. Each job prints its report; ``reconcile`` compares every row,
writes the differing keys to ``_differences`` in the target and exits with 1 if there are any;
``repair`` keeps the tables in versions: the first run takes them over from ``--loaded``, and
every run publishes a version in which differing orders are as the source has them, writing
only their folders; ``rollback`` makes an earlier version current again. Session settings come from
``spark-submit`` (or the defaults of a local run).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from flatload.plans import ingest, load, migrate, upkeep
from flatload.sinks.keyed import KeyedTables
from flatload.sinks.targets import ParquetTarget
from flatload.sources.nested import read_nested
from flatload.spec import TRANSFER_ORDER


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="flatload", description="Load nested orders into relational tables.")
    jobs = parser.add_subparsers(dest="job", required=True)
    extract = jobs.add_parser("extract", help="nested snapshot to the six target tables")
    extract.add_argument("--source", required=True)
    extract.add_argument("--target", required=True)
    staged = jobs.add_parser("ingest", help="staged delimited files to the six target tables")
    staged.add_argument("--staged", required=True)
    staged.add_argument("--target", required=True)
    staged.add_argument("--sep", default="|")
    staged.add_argument("--exact", action="store_true", help="the files were staged by this program")
    full = jobs.add_parser("migrate", help="stage, ingest, check and load; fail unless counts reconcile")
    full.add_argument("--source", required=True)
    full.add_argument("--staging", required=True)
    full.add_argument("--target", required=True)
    again = jobs.add_parser("reload", help="replace the target tables with a fresh extract")
    again.add_argument("--source", required=True)
    again.add_argument("--target", required=True)
    resumed = jobs.add_parser("restart", help="load the tables that a stopped run has not finished")
    resumed.add_argument("--source", required=True)
    resumed.add_argument("--target", required=True)
    resumed.add_argument("--run", required=True, help="name of the load; use a new one for each snapshot")
    newer = jobs.add_parser("incremental", help="extract orders updated since the last run's mark")
    newer.add_argument("--source", required=True)
    newer.add_argument("--target", required=True)
    newer.add_argument("--since", required=True, type=dt.datetime.fromisoformat, help="mark of the first run")
    compared = jobs.add_parser("reconcile", help="compare source and target row by row; fail on any difference")
    compared.add_argument("--source", required=True)
    compared.add_argument("--target", required=True)
    mended = jobs.add_parser("repair", help="rewrite the orders that differ from the source")
    mended.add_argument("--source", required=True)
    mended.add_argument("--loaded", help="tables to start from, for the first run")
    mended.add_argument("--target", required=True)
    earlier = jobs.add_parser("rollback", help="make an earlier version of repaired tables current")
    earlier.add_argument("--target", required=True)
    earlier.add_argument("--version", required=True, type=int)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"flatload-{args.job}").getOrCreate()
    target = ParquetTarget(spark, args.target)
    if args.job == "extract":
        report = load.extract(read_nested(spark, args.source), TRANSFER_ORDER, target)
    elif args.job == "ingest" and args.exact:
        report = ingest.ingest_exact(spark, args.staged, TRANSFER_ORDER, target, sep=args.sep)
    elif args.job == "ingest":
        report = ingest.ingest_folder(spark, args.staged, TRANSFER_ORDER, target, sep=args.sep)
    elif args.job == "migrate":
        report = migrate.migrate(spark, read_nested(spark, args.source), TRANSFER_ORDER, args.staging, target)
    elif args.job == "restart":
        report = load.restart_with_report(spark, read_nested(spark, args.source), TRANSFER_ORDER, target, args.run)
    elif args.job == "incremental":
        rows = load.incremental_extract(spark, read_nested(spark, args.source), TRANSFER_ORDER, args.target,
                                        "lastupdateddate", args.since)
        report = rows.agg(F.count("*").alias("orders"), F.max("lastupdateddate").alias("latest_update"))
    elif args.job == "reconcile":
        kept = KeyedTables(spark, args.target, TRANSFER_ORDER.key)
        loaded = kept.tables() if kept.current() else {name: target.read(name) for name in TRANSFER_ORDER.table_names()}
        report = upkeep.reconcile_rows(read_nested(spark, args.source), loaded, TRANSFER_ORDER, target)
        report.show(truncate=False)
        try:
            upkeep.assert_all_matched(report)
        except RuntimeError as differing:
            print(differing, file=sys.stderr)
            return 1
        return 0
    elif args.job == "repair":
        store = KeyedTables(spark, args.target, TRANSFER_ORDER.key)
        if args.loaded and store.current() is None:
            store.publish({name: ParquetTarget(spark, args.loaded).read(name) for name in TRANSFER_ORDER.table_names()})
        report = upkeep.repair(read_nested(spark, args.source), store, TRANSFER_ORDER).groupBy("action").count().orderBy("action")
    elif args.job == "rollback":
        store = KeyedTables(spark, args.target, TRANSFER_ORDER.key)
        store.switch_to(args.version)
        report = upkeep.version_report(store, [args.version])
    else:
        report = load.reload_with_report(spark, read_nested(spark, args.source), TRANSFER_ORDER, target)
    report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
