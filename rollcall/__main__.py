"""Command line: run one named job over a data folder and show or save its result.

    python -m rollcall list
    python -m rollcall run attendance_counts /data/tables [--out /data/out/attendance]
"""

from __future__ import annotations

import argparse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rollcall")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    from rollcall.plans.catalog import jobs

    catalog = jobs()
    if args.cmd == "list":
        for name in sorted(catalog):
            print(name)
        return

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rollcall-{args.job}").getOrCreate()
    df = catalog[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
