"""Publish a serving table to a relational database through Spark's JDBC writer.

Values are bound as statement parameters by the JDBC driver (never pasted into SQL text), rows
go in batches of ``batch_size`` and ``num_partitions`` bounds concurrent connections. Vector
columns are written as '[a,b,...]' text, which vector-typed columns accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewprep.functions.vectors import vector_literal


def vectors_as_text(df: DataFrame) -> DataFrame:
    """Replace every array<float> column by its bracketed text form."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, (T.FloatType, T.DoubleType)):
            cols.append(vector_literal(f.name).alias(f.name))
        else:
            cols.append(df[f"`{f.name}`"])
    return df.select(*cols)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 200,
    num_partitions: int = 8,
    column_types: str | None = None,
) -> None:
    """Write ``df`` to ``table`` in batches of bound parameters. The table is created when
    missing (with ``column_types`` when given); a primary key is declared by the caller's own
    DDL, since Spark's writer only creates columns and inserts rows."""
    writer = (
        vectors_as_text(df)
        .write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(num_partitions))
        .options(**(properties or {}))
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()
