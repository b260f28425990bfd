"""Keyed serving tables on Parquet: one row per key, earliest part wins, safe to replay.

A table is stored partitioned by the part_no each row came from, and is merge-on-read:

* loading stores each part's own candidate for every key of that part, and replaces the parts of
  the load as a whole. It never scans the rest of the table, so a load costs what its parts cost,
  however large the table has grown;
* reading resolves each key to the row of its earliest stored part. A key already stored from
  an earlier part is therefore not served again from a later one, and a part that arrives late
  still wins its keys. If a part is loaded again without a key, the next part that has it serves it;
* replaying a load rewrites the same parts with the same rows, so it changes nothing;
* ``compact`` writes the resolved rows to a new location, dropping shadowed rows.

Rows that a table leaves out are rejects. Those that lose within their own part are counted per key
beside the table when the part is loaded. A candidate that an earlier part shadows is a reject only
as long as that part has its key, so these are found when the rejects are read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewprep.operators.keys import pick_winners
from reviewprep.session import checkpoint_root
from reviewprep.sinks.files import write_partitioned

# Keys that several parts hold are sent to every task up to this many (about 60 MB).
MAX_BROADCAST_KEYS = 1_000_000

REJECT_COLUMNS = ["part_no", "user_id", "asin", "reason", "rejected_rows"]
REJECT_SCHEMA = "part_no int, user_id string, asin string, reason string, rejected_rows long"


def vector_options(rows: DataFrame) -> dict[str, str]:
    """Parquet options that write the vectors of ``rows`` plainly. Their numbers hardly ever repeat, so
    looking for a dictionary of them costs time and saves no room."""
    vectors = [field.name for field in rows.schema if field.dataType == T.ArrayType(T.FloatType())]
    return {f"parquet.enable.dictionary#{name}.list.element": "false" for name in vectors}


def load_keyed(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    key: list[str],
    rank: list[str],
    reset: bool = False,
    unique: bool = False,
    parts: Iterable[int] = (),
) -> None:
    """Load ``rows`` (with part_no and non-null keys) into the keyed table at ``path``.

    ``rank`` orders a part's rows within a key and should cover every stored column. ``unique``
    says the rows already hold one row per part and key and lie together by part, so they are
    written as they are. ``reset`` replaces the whole table; otherwise a missing table is created
    and the parts present in ``rows``, and any others of ``parts``, are replaced.
    """
    candidates = rows.select(*dict.fromkeys([*rank, *key])) if unique else pick_winners(rows, ["part_no", *key], rank)
    if reset:
        candidates.write.mode("overwrite").options(**vector_options(candidates)).option("partitionOverwriteMode", "static").partitionBy("part_no").parquet(path)
    else:
        write_partitioned(candidates, path, parts=parts, clustered=unique, **vector_options(candidates))


def resolve_keyed(stored: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the stored row of the earliest part (with part_no).

    A stored part holds at most one row per key, so only keys that several parts hold have rows to
    leave out. Those keys are found first, from the key columns alone. If they are few, every task
    gets them, and the stored rows are read where they are; otherwise both are dealt by key.
    """
    checkpoint_root(stored.sparkSession)
    held = stored.groupBy(*key).agg(F.min("part_no").alias("_first_part"), F.max("part_no").alias("_last_part"))
    repeated = held.where("_first_part < _last_part").drop("_last_part").checkpoint(eager=True)
    few = repeated.count() <= MAX_BROADCAST_KEYS
    rows = stored.join(F.broadcast(repeated) if few else repeated.hint("merge"), key, "left")
    return rows.where("_first_part IS NULL OR part_no = _first_part").drop("_first_part")


def stored_candidates(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every part's candidates. A table that may hold no rows yet needs its ``schema``."""
    reader = spark.read if schema is None else spark.read.schema(T.StructType([*schema.fields, T.StructField("part_no", T.IntegerType())]))
    return reader.parquet(path)


def read_keyed(spark: SparkSession, path: str, key: list[str], columns: list[str], schema: T.StructType | None = None) -> DataFrame:
    """The served rows, as ``columns``."""
    return resolve_keyed(stored_candidates(spark, path, schema), key).select(*columns)


def shadowed_rows(spark: SparkSession, path: str, key: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Stored rows whose key is served from an earlier part: the rejects of later loads."""
    stored = stored_candidates(spark, path, schema)
    first = stored.groupBy(*key).agg(F.min("part_no").alias("_first_part"))
    return stored.join(first, key).where(F.col("part_no") > F.col("_first_part")).drop("_first_part")


def read_rejects(spark: SparkSession, path: str, table: str, key: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Every row that the keyed table ``table`` leaves out at present, counted by part, key and
    reason. ``path`` holds what was rejected within each part. With the served rows, these are
    all rows that were offered to the table."""
    user = F.col(key[0]) if len(key) == 2 else F.lit(None).cast("string")
    shadowed = shadowed_rows(spark, table, key, schema).select(
        "part_no", user.alias("user_id"), F.col(key[-1]).alias("asin"), F.lit("duplicate key").alias("reason"),
        F.lit(1).cast("long").alias("rejected_rows"))
    own = spark.read.schema(REJECT_SCHEMA).parquet(path).select(*REJECT_COLUMNS)
    return own.union(shadowed).groupBy(*REJECT_COLUMNS[:-1]).agg(F.sum("rejected_rows").alias("rejected_rows"))


def compact(spark: SparkSession, path: str, key: list[str], target: str) -> None:
    """Write the resolved table (shadowed rows removed) to ``target``, keeping part_no."""
    resolve_keyed(spark.read.parquet(path), key).write.mode("overwrite").partitionBy("part_no").parquet(target)
