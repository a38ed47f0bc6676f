"""Report output: one dataset per named report.

Reports with a ``timeframe`` column are partitioned by it, so a reader of one
timeframe touches only its folder.  Row order is carried by a ``position``
column rather than by file order, which a partitioned write does not keep.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.common import ranked


def write_report(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write one report, partitioned by ``timeframe`` when it has one."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if "timeframe" in df.columns:
        writer = writer.partitionBy("timeframe")
    writer.save(path)
    return path


def in_order(report: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``: the place of each row in ``order``, a leading ``-`` meaning descending.

    Rows are numbered within their league and timeframe, unless the order names these itself.
    """
    columns = [c.removeprefix("-") for c in order]
    groups = [c for c in ("league_id", "timeframe") if c in report.columns and c not in columns]
    return ranked(report, groups, [F.desc(c[1:]) if c[0] == "-" else F.asc(c) for c in order])


def write_reports(
    reports: Mapping[str, DataFrame],
    out_dir: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    parallel: int = 8,
    orders: Mapping[str, Sequence[str]] | None = None,
) -> list[str]:
    """Write each report to ``out_dir/<name>``; return the written paths.

    A report named in ``orders`` gets a ``position`` in that order (see ``in_order``).

    Reports are independent jobs; up to ``parallel`` of them are submitted at
    once so the scheduler can fill the cluster while small reports finish.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in reports}
    orders = orders or {}

    def write(name: str, report: DataFrame) -> str:
        placed = in_order(report, orders[name]) if name in orders else report
        return write_report(placed, paths[name], fmt, mode)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write, name, report) for name, report in reports.items()]
        return [f.result() for f in futures]


def read_report(
    spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Read one written report back.

    An empty report with timeframes leaves no file to take its columns from; name its ``schema`` then.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        return reader.option("header", "true").schema(schema).load(f"{out_dir.rstrip('/')}/{name}")
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    return reader.load(f"{out_dir.rstrip('/')}/{name}")


def written_summary(
    spark: SparkSession, out_dir: str, reports: Mapping[str, DataFrame], fmt: str = "parquet"
) -> DataFrame:
    """``report, timeframe, rows`` for each written report, read back from storage."""
    parts = []
    for name, report in reports.items():
        df = read_report(spark, out_dir, name, fmt, report.schema)
        tf = F.col("timeframe") if "timeframe" in df.columns else F.lit(None).cast("string")
        parts.append(
            df.groupBy(tf.alias("timeframe"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .select(F.lit(name).alias("report"), "timeframe", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
