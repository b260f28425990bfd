"""File sinks partitioned by part_no.

Writes use dynamic partition overwrite, so rewriting some parts leaves the others as they
were. Spark replaces only parts that have rows, so a writer is told which parts it stands for;
those that come out empty are overwritten one by one and keep no stale rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewprep.schemas import ITEM_MERGED, ITEM_SCHEMA, MERGED_COLUMNS, REVIEW_MERGED, REVIEW_SCHEMA

# Merged rows as written to JSON: the review fields, then the product fields; part_no comes
# from the folder name.
MERGED_SCHEMA = T.StructType(
    [
        T.StructField("parent_asin", T.StringType()),
        *[REVIEW_SCHEMA[name] for name in REVIEW_MERGED],
        *[ITEM_SCHEMA[name] for name in ITEM_MERGED],
        T.StructField("part_no", T.IntegerType()),
    ]
)


def cluster_by_part(df: DataFrame) -> DataFrame:
    """Bring the rows of a part together, so it is written as a few files rather than one per task.
    A large part is dealt over several tasks, by its measured size."""
    return df.hint("rebalance", "part_no")


def stored_parts(spark: SparkSession, path: str) -> list[int]:
    """The part numbers that have a folder under ``path``; none if nothing is stored there."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    names = [status.getPath().getName() for status in fs.listStatus(at)] if fs.exists(at) else []
    return sorted(int(name.removeprefix("part_no=")) for name in names if name.startswith("part_no="))


def write_partitioned(
    df: DataFrame, path: str, fmt: str = "parquet", parts: Iterable[int] = (), clustered: bool = False, **options: str
) -> list[int]:
    """Write ``df`` partitioned by part_no. Replaces the parts that ``df`` has rows of and all of
    ``parts``, of which some may have none; returns both. ``clustered`` rows are written as they
    are dealt."""
    rows, seen = df if clustered else cluster_by_part(df), Observation()
    (
        rows.observe(seen, F.collect_set("part_no").alias("parts"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy("part_no")
        .format(fmt)
        .save(path)
    )
    filled = set(seen.get["parts"])
    for part_no in sorted(set(parts) - filled):
        write_one_part(df.limit(0), path, part_no, fmt, **options)
    return sorted(filled | set(parts))


def write_one_part(df: DataFrame, path: str, part_no: int, fmt: str = "parquet", **options: str) -> None:
    """Replace exactly one part's folder with ``df`` (which may be empty)."""
    rows = df.drop("part_no") if "part_no" in df.columns else df
    rows.write.mode("overwrite").options(**options).format(fmt).save(f"{path.rstrip('/')}/part_no={int(part_no)}")


def write_merged_json(merged: DataFrame, path: str, parts: Iterable[int] = (), clustered: bool = False) -> list[int]:
    """Merged rows as gzip JSON Lines, one folder per part_no."""
    return write_partitioned(merged, path, "json", parts, clustered, compression="gzip")


def read_merged_json(spark: SparkSession, path: str) -> DataFrame:
    """Read merged JSON Lines back with the merged schema (no inference)."""
    return spark.read.schema(MERGED_SCHEMA).json(path).select(*MERGED_COLUMNS)


def write_parquet_parts(df: DataFrame, path: str, parts: Iterable[int] = (), clustered: bool = False) -> list[int]:
    """Snappy Parquet partitioned by part_no (dynamic overwrite)."""
    return write_partitioned(df, path, "parquet", parts, clustered, compression="snappy")


def publish_part_files(spark: SparkSession, written: str, folder: str) -> None:
    """Move parts that Spark has written as one file each, under ``part_no=`` folders, into
    ``folder`` as reviews_part_NNNNNN.jsonl.gz files. The rows are not touched."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(path(folder))
    for status in fs.globStatus(path(f"{written}/part_no=*/part-*")):
        number = int(status.getPath().getParent().getName().removeprefix("part_no="))
        target = path(f"{folder}/reviews_part_{number:06d}.jsonl.gz")
        if not fs.rename(status.getPath(), target):
            raise FileExistsError(f"{target} is there already, or part {number} has several files")
