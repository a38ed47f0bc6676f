"""Readers for the stored tables.

Tables are Parquet datasets named ``<name>.parquet`` under one data folder.  The
readers only name the columns a job needs; Catalyst prunes the scan to them and
pushes the job's filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROSTER_COLUMNS = (
    "league_id",
    "game_date",
    "venue",
    "game_on",
    "big_cash",
    "player",
    "attend",
    "eat",
    "source",
    "row_no",
    "loaded_at",
)

# The seven cells of a form plus its league: the fact columns.
FACT_COLUMNS = ("league_id", "game_date", "venue", "game_on", "player", "attend", "eat", "big_cash")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file-name pattern under which a stream finds a table, stored as one file or as a folder."""
    path = table_path(data_dir, name)
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, "*.parquet") if files.getFileStatus(location).isDirectory() else (data_dir, f"{name}.parquet")


def roster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded weekly forms, one row per roster line."""
    return read_table(spark, data_dir, "roster_lines")


def leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per league with its settings."""
    return read_table(spark, data_dir, "leagues")


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered rename rules per league."""
    return read_table(spark, data_dir, "aliases")


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player attributes per league."""
    return read_table(spark, data_dir, "members")


def form_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly arrived zip archives of weekly workbooks, one row per archive."""
    return read_table(spark, data_dir, "form_files")
