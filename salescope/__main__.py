"""Command line: run the reports, load tables or answer SQL over the shop tables.

    python -m salescope reports --tables /data/shop --out /exports [--preview]
    python -m salescope load    --tables /raw/shop  --store /warehouse/shop
    python -m salescope reload  --tables /raw/shop  --store /warehouse/shop
    python -m salescope dedup   --tables /raw/shop  --store /warehouse/shop
    python -m salescope sql     --tables /data/shop "SELECT count(*) FROM shop_orders" [--rows 20] [--out /exports/answer]

``--tables`` is a folder of ``<table>.parquet`` files, or ``catalog:<database>`` for tables
registered in the session catalog (``catalog:`` alone for the current database). Under
``spark-submit`` the session comes from the submit options; otherwise a local session is
started with ``--master``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from salescope.plans.loading import load_shop_tables, reload_tables, store_distinct_tables
from salescope.plans.reports import BUSINESS_REPORTS, adhoc_sql, preview_result, run_reports
from salescope.session import RECOMMENDED_CONF
from salescope.sources.sinks import export_csv
from salescope.sources.tables import read_catalog_tables, read_shop_tables


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("salescope")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _print_rows(df, n: int = 5) -> None:
    preview = preview_result(df, [], n).collect()
    print(" | ".join(df.columns))
    for row in preview:
        print(" | ".join("" if v is None else str(v) for v in list(row)[:-1]))
    if preview and preview[0]["total_rows"] > n:
        print(f"... ({preview[0]['total_rows']} rows total)")


def _print_answer(df, rows: int | None) -> None:
    """Every row of ``df``, or the first ``rows``, fetched one partition after another."""
    print(" | ".join(df.columns))
    for row in (df if rows is None else df.limit(rows)).toLocalIterator():
        print(" | ".join("" if v is None else str(v) for v in row))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salescope", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master when not run under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    reports = sub.add_parser("reports", help="run and export the twelve business reports")
    reports.add_argument("--tables", required=True)
    reports.add_argument("--out", required=True)
    reports.add_argument("--preview", action="store_true", help="print the first rows of each report")
    reports.add_argument("--validated", action="store_true", help="the tables were stored by 'load', so skip de-duplication")
    for name, does in (("load", "validate and store the five tables"), ("reload", "store the five tables as given"), ("dedup", "store the five tables without repeated rows")):
        p = sub.add_parser(name, help=does)
        p.add_argument("--tables", required=True)
        p.add_argument("--store", required=True)
    sql = sub.add_parser("sql", help="answer a SQL statement over the five tables")
    sql.add_argument("--tables", required=True)
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=None, help="print this many rows at most; all by default")
    sql.add_argument("--out", default=None, help="write every row to this folder instead of printing")
    sql.add_argument("--format", choices=("csv", "parquet"), default="csv", help="format of --out")
    args = parser.parse_args(argv)

    spark = _session(args.master)
    validated = getattr(args, "validated", False)
    if args.tables.startswith("catalog:"):
        tables = read_catalog_tables(spark, args.tables.removeprefix("catalog:") or None, deduplicated=validated)
    else:
        tables = read_shop_tables(spark, args.tables, deduplicated=validated)
    if args.command == "reports":
        manifest = run_reports(tables, args.out).collect()
        for row in manifest:
            print(f"{row.report}: {row.status}" + (f", {row.row_count} rows" if row.status == "ok" else f" ({row.error})"))
            if args.preview and row.status == "ok":
                _print_rows(BUSINESS_REPORTS[row.report](tables))
        failed = [r.report for r in manifest if r.status != "ok"]
        print(f"{len(manifest) - len(failed)} of {len(manifest)} reports exported to {args.out}" + (f"; failed: {', '.join(failed)}" if failed else ""))
        return 1 if failed else 0
    if args.command == "load":
        rows = load_shop_tables(tables, args.store).collect()
        for row in rows:
            print(f"{row.table_name}.{row.check_name}: {row.violations}")
        clean = all(r.violations == 0 for r in rows)
        print("stored all five tables" if clean else "violations found; stored tables left unchanged")
        return 0 if clean else 1
    if args.command == "reload":
        for row in reload_tables(tables, args.store).collect():
            print(f"{row.table_name}: {row.row_count} rows")
        return 0
    if args.command == "dedup":
        for row in store_distinct_tables(tables, args.store).collect():
            print(f"{row.table_name}: {row.rows_in} rows in, {row.rows_out} stored")
        return 0
    answer = adhoc_sql(tables, args.statement)
    if args.out is None:
        _print_answer(answer, args.rows)
    elif args.format == "csv":
        export_csv(answer, args.out)
    else:
        answer.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
