"""Helpers shared by the operators: stored intermediate results and report shapes."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for intermediate results.

    It is the session's checkpoint folder.  A session on one machine that names none
    gets a temporary folder; a cluster must name one.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder for ``name``.

    Used for tables a job writes to cut lineage or to stage streaming output;
    each call returns a new, unused path.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/rollcall/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to the shared folder and return it as read from there.

    Cuts the lineage of results that many jobs reuse, survives lost executors, and lets
    the planner choose joins by the stored size.  Each call computes ``df`` anew, so
    later calls see changed inputs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_report(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    *,
    distinct: str | Column | None = None,
    scale: int | Column | None = None,
) -> DataFrame:
    """Group by ``keys`` and count rows (or distinct values of ``distinct``).

    ``scale`` multiplies the count, e.g. a rate per game.  The result is a
    ``bigint`` column named ``measure``.
    """
    if distinct is None:
        agg = F.count(F.lit(1))
    else:
        agg = F.count_distinct(F.col(distinct) if isinstance(distinct, str) else distinct)
    value = agg.cast("long")
    if scale is not None:
        value = (value * (F.lit(scale) if isinstance(scale, int) else scale)).cast("long")
    return df.groupBy(*keys).agg(value.alias(measure))


def ranked(
    report: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` within each ``partition`` group.

    The rows are dealt into ranges of that order and numbered within each range; the
    numbers then move up by the rows that earlier ranges hold of the same group.  So a
    group of any size is shared by many tasks.  The ranges are stored, as the numbers
    and the counts must see the same ones.  So is the report, as Spark reads it twice:
    to find the bounds of the ranges, and to deal the rows.
    """
    ranges = materialize(report, "unranked").repartitionByRange(*partition, *order).withColumn("__range", F.spark_partition_id())
    ranges = materialize(ranges, "ranges")
    earlier = Window.partitionBy(*partition).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    held = ranges.groupBy("__range", *partition).count()
    held = held.select(
        *[F.col(c).alias(f"__of_{c}") for c in ("__range", *partition)],
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in ("__range", *partition)]
    place = F.row_number().over(Window.partitionBy("__range", *partition).orderBy(*order))
    return (
        ranges.withColumn("__place", place)
        .join(held, same)
        .select(*report.columns, (F.col("__before") + F.col("__place")).cast("int").alias(name))
    )
