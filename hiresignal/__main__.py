"""Command line: run the scheduled refresh or one query.

    python -m hiresignal refresh --input <raw tables> --warehouse <folder>
    python -m hiresignal query <module>.<function> --input <raw tables> [--output <folder>]
"""

from __future__ import annotations

import argparse
import importlib

from hiresignal.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hiresignal")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="land sources, load silver, rebuild the warehouse")
    refresh.add_argument("--input", required=True)
    refresh.add_argument("--warehouse", required=True)
    query = sub.add_parser("query", help="run one query, e.g. trends_reports.trends_keyword_analysis")
    query.add_argument("name")
    query.add_argument("--input", required=True)
    query.add_argument("--output", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        from hiresignal.plans.pipeline import run_full_refresh

        for name, path in sorted(run_full_refresh(spark, args.input, args.warehouse)[0].items()):
            print(f"{name}\t{path}")
    else:
        module, function = args.name.rsplit(".", 1)
        df = getattr(importlib.import_module(f"hiresignal.plans.{module}"), function)(spark, args.input)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
