"""Command-line entry points.

    python -m statline rebuild-warehouse --teams T --games G --database DB --location PATH
    python -m statline report-batch --teams T --games G --history PATH [grid options]

Inputs are comma-delimited files with a header line (``--format csv``, the default)
or Parquet tables of the same text columns (``--format parquet``). The Spark master
and resources come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession


def _inputs(spark: SparkSession, args) -> tuple[DataFrame, DataFrame]:
    from statline.sources import csv

    if args.format == "csv":
        return csv.read_teams_csv(spark, args.teams), csv.read_games_csv(spark, args.games, multiline=not args.single_lines)
    return spark.read.parquet(args.teams), spark.read.parquet(args.games)


def _band(text: str) -> tuple[float, float, float, int]:
    lo, step, width, count = text.split(",")
    return float(lo), float(step), float(width), int(count)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="statline")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("rebuild-warehouse", "report-batch"):
        s = sub.add_parser(name)
        s.add_argument("--teams", required=True, help="team list file or folder")
        s.add_argument("--games", required=True, help="scores file or folder")
        s.add_argument("--format", choices=["csv", "parquet"], default="csv")
        s.add_argument("--single-lines", action="store_true", help="no field holds a line break: large files are read by many tasks")
    rebuild = sub.choices["rebuild-warehouse"]
    rebuild.add_argument("--database", required=True)
    rebuild.add_argument("--location", required=True, help="folder of the warehouse database")
    batch = sub.choices["report-batch"]
    batch.add_argument("--history", required=True, help="root folder of the saved report histories")
    batch.add_argument("--first-season", type=int, default=1966)
    batch.add_argument("--last-season", type=int, default=2021)
    batch.add_argument("--temperature-bands", type=_band, default=(-10, 10, 9, 11), help="lo,step,width,count")
    batch.add_argument("--spread-bands", type=_band, default=(0, 0.5, 0.5, 41), help="lo,step,width,count")
    batch.add_argument("--line-bands", type=_band, default=(25, 5, 4.5, 9), help="lo,step,width,count")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"statline {args.command}").getOrCreate()
    teams, games = _inputs(spark, args)
    if args.command == "rebuild-warehouse":
        from statline.plans.warehouse import describe_tables, rebuild_warehouse

        counts = rebuild_warehouse(spark, teams, games, args.database, args.location)
        for row in counts.collect():
            print(json.dumps(row.asDict()))
        for row in describe_tables(spark, args.database).collect():
            print(json.dumps(row.asDict()))
    else:
        from statline.operators import prepare
        from statline.operators.summaries import Sources
        from statline.plans.batch import Grid, report_batch

        grid = Grid(
            y0=args.first_season,
            y1=args.last_season,
            temperature=args.temperature_bands,
            spread=args.spread_bands,
            line=args.line_bands,
        )
        sources = Sources.joined(prepare.type_games(games), prepare.clean_teams(teams))
        rows = report_batch(spark, sources, teams, args.history, grid)
        print(json.dumps({"rows_appended": rows.count()}))
    return 0
