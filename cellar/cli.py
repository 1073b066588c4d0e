"""Command line for the batch jobs: ``spark-submit cellar/cli.py <job> --tables DIR [options]``.

Each job reads the tables it needs from ``--tables`` (one ``<name>.parquet``
per table), or text files from ``--files``, and writes to ``--target``.  Any failure is printed and ends the
process with exit status 1, so a scheduler sees it.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cellar.plans import bundles, calls, people
from cellar.sources.jdbc import export_jdbc
from cellar.sources.tables import read_table

# Jobs that write a table or folder and take (spark, tables_dir, target=...).
WRITE_JOBS = {
    "import-delimited": people.import_delimited,
    "import-delimited-sorted": people.import_delimited_sorted,
    "merge-import": people.merge_import_into_table,
    "quarantine-lines": people.quarantine_bad_lines,
    "export-delimited": people.export_delimited,
    "copy-table": people.copy_table,
    "copy-table-grouped": people.copy_table_grouped,
    "upsert-cells": people.upsert_cells,
    "write-table": people.write_table,
    "load-calls": calls.load_calls,
    "quarantine-calls": calls.quarantine_bad_calls,
    "merge-calls": calls.merge_calls_into_phone,
    "store-bundles": bundles.store_day_bundles,
    "rebuild-bundles": bundles.rebuild_day_bundles,
    "migrate-bundles": bundles.migrate_calls_to_bundles,
    "split-shapes": bundles.split_phone_by_shape,
    "repair-bundles": bundles.repair_bundles,
    "expire-calls": bundles.expire_old_calls,
    "store-contacts": calls.store_contacts,
}


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cellar", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)
    for name in WRITE_JOBS:
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
        p.add_argument("--target", required=True, help="location to write; must not be an input")
    p = sub.add_parser("import-text-files", help="load delimited text files into a new people table")
    p.add_argument("--files", required=True, help="folder holding the text files")
    p.add_argument("--target", required=True, help="location to write; must not be an input")
    p = sub.add_parser("export-jdbc", help="append people rows as (id, name, age) to a database table")
    p.add_argument("--tables", required=True)
    p.add_argument("--url", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--user")
    p.add_argument("--password")
    p.add_argument("--driver")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"cellar-{args.job}").getOrCreate()
    try:
        if args.job == "export-jdbc":
            export_jdbc(read_table(spark, args.tables, "people"), args.url, args.table,
                        user=args.user, password=args.password, driver=args.driver)
        elif args.job == "import-text-files":
            people.import_text_files(spark, args.files, target=args.target).count()
        else:
            WRITE_JOBS[args.job](spark, args.tables, target=args.target).count()
    except Exception as exc:
        print(f"cellar {args.job} failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
