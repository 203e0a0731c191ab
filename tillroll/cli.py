"""Command-line jobs, for ``spark-submit`` or ``python -m tillroll``.

    profile  --input RAW --out DIR         profile a raw export
    build    --input RAW --namespace NS    clean a raw export and write the star schema
                                           (--strict: refuse rows that cannot be loaded)
    load     --input RAW --namespace NS    add a raw export to an existing star schema
    reset    --namespace NS                empty the five tables, keeping their schemas
    reports  --namespace NS --out DIR      save the eight basket and sales reports
    check    --namespace NS                list key problems of a stored star schema

RAW is a Parquet copy of the export (``--csv`` for a headed CSV file).  The
session comes from the environment (``spark-submit`` settings); shared
scratch data goes below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import warehouse
from tillroll.plans import loading, pipelines
from tillroll.schema import FACT_SALES
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.raw import read_raw_sales, read_raw_sales_csv
from tillroll.sources.warehouse import read_star_schema


def _raw(spark: SparkSession, args) -> DataFrame:
    return read_raw_sales_csv(spark, args.input) if args.csv else read_raw_sales(spark, args.input)


def _integrity(spark: SparkSession, namespace: str) -> DataFrame:
    star = read_star_schema(spark, namespace)
    pk = warehouse.all_primary_key_violations(star.tables()).select(
        F.lit("primary_key").alias("kind"), "*")
    fk = warehouse.missing_parent_counts(star.facts, star.tables(), FACT_SALES).select(
        F.lit("foreign_key").alias("kind"), "*")
    return pk.unionByName(fk)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["profile", "build", "load", "reset", "reports", "check"])
    parser.add_argument("--input", help="raw export (Parquet, or CSV with --csv)")
    parser.add_argument("--csv", action="store_true", help="the input is a headed CSV file")
    parser.add_argument("--namespace", help="folder of the star-schema tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--strict", action="store_true",
                        help="build: stop before writing when any row would be rejected")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillroll-{args.command}").getOrCreate()
    ensure_checkpoint_dir(spark)
    if args.command == "profile":
        result = pipelines.save_profile(spark, _raw(spark, args), args.out)
    elif args.command == "build":
        raw = _raw(spark, args)
        result = loading.build_star_from_rows(spark, raw, args.namespace,
                                              "fail" if args.strict else "quarantine",
                                              loading.files_key(spark, raw))
    elif args.command == "load":
        raw = _raw(spark, args)
        result = loading.load_raw_rows(spark, raw, args.namespace, loading.files_key(spark, raw))
    elif args.command == "reset":
        result = loading.reset_warehouse(spark, args.namespace)
    elif args.command == "reports":
        result = pipelines.save_sales_reports(spark, read_star_schema(spark, args.namespace), args.out)
    else:
        result = _integrity(spark, args.namespace)
    result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
