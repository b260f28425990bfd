"""The review jobs: merge, transform (one part or all parts), load, and the dump splitter.

Each job is a short composition of operators; outputs are written partitioned by part_no so
re-running a job, or one part of it, rewrites only what it produced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewprep.functions.vectors import placeholder_vector
from reviewprep.operators.embed import Encoder, embed_in_batches
from reviewprep.operators.encode import encode_features
from reviewprep.operators.keys import constraint_reason, part_candidates, part_product_candidates, rejects_within_parts
from reviewprep.operators.merge import count_per_part, join_reviews_items, part_files
from reviewprep.operators.parts import assign_parts
from reviewprep.operators.prepare import clean_reviews, prepare_reviews
from reviewprep.operators.split import count_null_cells, distinct_features, distinct_product_text, distinct_review_text
from reviewprep.schemas import (
    ENCODED_COLUMNS,
    PART_SIZE,
    PRODUCT_KEY,
    REVIEW_KEY,
    SERVING_FEATURE_SCHEMA,
)
from reviewprep.sinks.files import (
    cluster_by_part,
    publish_part_files,
    read_merged_json,
    stored_parts,
    write_merged_json,
    write_one_part,
    write_parquet_parts,
)
from reviewprep.session import checkpoint_root, run_together, task_count
from reviewprep.sinks.serving import load_keyed, read_keyed, read_rejects
from reviewprep.sources.files import check_part_files, read_part_files
from reviewprep.sources.lines import read_dump_parts, rejected_lines, valid_lines
from reviewprep.sources.tables import review_part_rows

DATASETS = ("product", "review", "features", "full")

_VECTOR = T.ArrayType(T.FloatType())
_texts = lambda *names: [T.StructField(name, T.StringType()) for name in names]

# The keyed serving tables: their keys and columns.
TABLE_KEYS = {"review_product_metadata": REVIEW_KEY, "product_embeddings": PRODUCT_KEY, "review_embeddings": ["reviewerid", "asin"]}
TABLE_SCHEMAS = {
    "review_product_metadata": SERVING_FEATURE_SCHEMA,
    "product_embeddings": T.StructType([*_texts("asin", "product_information"), T.StructField("product_embedding", _VECTOR)]),
    "review_embeddings": T.StructType([*_texts("reviewerid", "asin", "reviewtext"), T.StructField("review_embedding", _VECTOR)]),
}
SERVING_TABLES = tuple(TABLE_KEYS)

# Rows with a vector take about 2 KB each, and a task sorts its rows by part when it writes them.
ROWS_PER_TASK = 100_000


# --- merge -----------------------------------------------------------------------------------


def merge_job(spark: SparkSession, reviews: DataFrame, items: DataFrame, out_path: str) -> DataFrame:
    """Join the reviews of every part file to product metadata and write the merged rows as
    gzip JSON Lines per part. A part whose rows match no product is left empty. Returns the
    merged row count of each part file, taken from what was written and stored beside it."""
    files = part_files(reviews).persist()
    parts = [row["part_no"] for row in files.select("part_no").collect()]  # one number a part file
    write_merged_json(join_reviews_items(review_part_rows(reviews), items), out_path, parts)
    counts = f"{out_path.rstrip('/')}_counts"
    count_per_part(files, read_merged_json(spark, out_path)).write.mode("overwrite").parquet(counts)
    return spark.read.parquet(counts)


def merge_part_files(spark: SparkSession, folder: str, items: DataFrame, out_path: str) -> DataFrame:
    """Merge all part files of ``folder``, leaving out damaged ones whole, and report what became of
    each file: file_name, part_no, readable, error and merged_rows, counted in what was written.
    A damaged part keeps the merged rows that an earlier, intact delivery gave it."""
    files = check_part_files(spark, folder).persist()
    intact = files.where("error IS NULL").select("path", "part_no").collect()  # one row a part file
    parts = [row["part_no"] for row in intact]
    if intact:
        reviews = read_part_files(spark, [row["path"] for row in intact])
        write_merged_json(join_reviews_items(reviews, items), out_path, parts)
        merged = read_merged_json(spark, out_path)
    else:
        merged = spark.createDataFrame([], "part_no int")
    counts = count_per_part(files.where("error IS NULL"), merged)
    return files.join(counts, "part_no", "left").select(
        "file_name", "part_no", F.col("error").isNull().alias("readable"), "error",
        F.when(F.col("error").isNull(), F.col("merged_rows")).otherwise(0).alias("merged_rows"))


# --- transform -------------------------------------------------------------------------------


def transform_rows(merged: DataFrame, stats: DataFrame | None = None, by: str | None = "part_no") -> DataFrame:
    """Merged rows to encoded rows: filter, derive, default, clean, standardize, encode."""
    return encode_features(clean_reviews(prepare_reviews(merged)), stats, by)


def _split(encoded: DataFrame, *also: str) -> dict[str, DataFrame]:
    return {
        "product": distinct_product_text(encoded, *also),
        "review": distinct_review_text(encoded, *also),
        "features": distinct_features(encoded, *also),
    }


def write_transform_outputs(spark: SparkSession, encoded: DataFrame, root: str, parts: Iterable[int] = ()) -> None:
    """Write the full encoded dataset, then the product text, review text and feature datasets
    derived from what was written (so the encoding runs once). Replaces the parts with rows in
    ``encoded``, and all of ``parts``, in each dataset."""
    root = root.rstrip("/")
    parts = write_parquet_parts(encoded, f"{root}/full", parts)
    full = spark.read.schema(encoded.schema).parquet(f"{root}/full").select(*ENCODED_COLUMNS)
    if parts != stored_parts(spark, f"{root}/full"):
        full = full.where(F.col("part_no").isin(parts))
    # Equal rows have one asin and so one lot. The distincts group by part and lot too, so they use
    # this partitioning instead of shuffling again, and write each part as a file a lot.
    tasks = task_count(spark)
    lot = F.pmod(F.xxhash64("asin"), F.lit(-(-tasks // max(1, len(parts)))))
    split = _split(full.withColumn("_lot", lot).repartition(tasks, "part_no", "_lot"), "_lot")
    run_together(spark, *[partial(write_parquet_parts, df.drop("_lot"), f"{root}/{name}", parts, True) for name, df in split.items()])


def transform_all_parts(spark: SparkSession, merged: DataFrame, root: str) -> DataFrame:
    """Encode every merged part (each with its own statistics) and write the four datasets. They
    stand for all parts: one that was stored before but has no rows any more is left empty."""
    root, encoded = root.rstrip("/"), transform_rows(merged)
    write_transform_outputs(spark, encoded, root, stored_parts(spark, f"{root}/full"))
    return spark.read.schema(encoded.schema).parquet(f"{root}/full").select(*ENCODED_COLUMNS)


def transform_part(spark: SparkSession, merged: DataFrame, part_no: int, root: str) -> DataFrame:
    """Encode merged part ``part_no`` with its own statistics and replace that part in each of
    the four datasets (an empty result leaves the part empty)."""
    root = root.rstrip("/")
    encoded = transform_rows(merged.where(F.col("part_no") == part_no))
    write_one_part(encoded, f"{root}/full", part_no)
    full = spark.read.schema(encoded.schema).parquet(f"{root}/full").where(F.col("part_no") == part_no).select(*ENCODED_COLUMNS)
    for name, df in _split(full).items():
        write_one_part(df, f"{root}/{name}", part_no)
    return full


def read_cleaned(spark: SparkSession, root: str, part_no: int, dataset: str = "features") -> DataFrame:
    """One part of a cleaned dataset written by the transform job; partition pruning reads
    only that part's folder."""
    if dataset not in DATASETS:
        raise ValueError(f"dataset must be one of {DATASETS}")
    return spark.read.parquet(f"{root.rstrip('/')}/{dataset}").where(F.col("part_no") == part_no)


# --- load ------------------------------------------------------------------------------------


def serving_features(winners: DataFrame) -> DataFrame:
    """Winning encoded rows in the 29-column serving layout, keeping part_no for storage."""
    return winners.select(
        "part_no", *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SERVING_FEATURE_SCHEMA.fields]
    )


def _embed(df: DataFrame, text_col: str, out_col: str, encoder_factory: Callable[[], Encoder] | None) -> DataFrame:
    """Embed ``text_col``. Vectors always have the serving width: the placeholder by
    construction, an encoder because ``embed_in_batches`` fails the task otherwise."""
    if encoder_factory is None:
        return df.withColumn(out_col, placeholder_vector(text_col))
    return embed_in_batches(df, text_col, out_col, encoder_factory)


def spread_parts(df: DataFrame, rows: dict[int, int]) -> DataFrame:
    """Deal rows evenly over the cluster, those of a part to tasks beside each other: a part is written
    as a few files only, and no task holds many more than ``ROWS_PER_TASK`` rows. ``rows`` has the
    number of rows of each part."""
    parts, total = sorted(rows), sum(rows.values())
    if not total:
        return df
    each = min(ROWS_PER_TASK, total / task_count(df.sparkSession))
    before = [0, *accumulate(rows[part] for part in parts)]
    starts, lots = [int(n / each) for n in before[:-1]], [max(1, round(rows[part] / each)) for part in parts]
    own = lambda numbers: F.get(F.lit(numbers), F.array_position(F.lit(parts), F.col("part_no")).cast("int") - 1)
    key = F.xxhash64("asin", "user_id" if "user_id" in df.columns else "asin")
    tasks = max(start + n for start, n in zip(starts, lots))
    return df.repartitionById(tasks, (own(starts) + F.pmod(key, own(lots))).cast("int"))


def serving_rows(
    table: str, candidates: DataFrame, parts: dict[int, int], encoder_factory: Callable[[], Encoder] | None = None
) -> tuple[DataFrame, DataFrame]:
    """(rows to load into ``table``, rejects within parts) from the parts' candidates. ``parts`` has
    their number for each part."""
    if table == "review_product_metadata":
        reason = F.when(F.col("user_id").isNull(), F.lit("null key"))
        rows = serving_features(spread_parts(candidates.where(reason.isNull()), parts))
    elif table == "review_embeddings":
        reason = constraint_reason(F.col("user_id"), F.col("asin"))
        kept = spread_parts(candidates.where(reason.isNull()).select("part_no", "user_id", "asin", "text"), parts)
        rows = _embed(kept.select("part_no", F.col("user_id").alias("reviewerid"), "asin", F.col("text").alias("reviewtext")),
                      "reviewtext", "review_embedding", encoder_factory)
    else:
        reason = constraint_reason(None, F.col("asin"))
        rows = _embed(spread_parts(candidates.where(reason.isNull()).drop("offered"), parts),
                      "product_information", "product_embedding", encoder_factory)
    return rows, rejects_within_parts(candidates, reason)


def load_serving_tables(
    spark: SparkSession,
    encoded: DataFrame,
    root: str,
    reset: bool = False,
    encoder_factory: Callable[[], Encoder] | None = None,
    tables: tuple[str, ...] = SERVING_TABLES,
    parts: Iterable[int] = (),
) -> None:
    """Load serving tables from encoded rows of one or more parts, in place of what was stored of
    these parts, and write beside them which rows each part rejects and why.

    Name the parts in ``parts`` if some may have no rows any more. The review feature and review
    embedding tables share one winner per (user_id, asin), so a rating and a text never come from
    different reviews.
    """
    root, parts = root.rstrip("/"), list(parts)

    def load(names: list[str], candidates: DataFrame) -> None:
        candidates = candidates.persist()
        counts = {row["part_no"]: row["count"] for row in candidates.groupBy("part_no").count().collect()}  # a row a part

        def write(table: str) -> None:
            rows, rejects = serving_rows(table, candidates, counts, encoder_factory)
            for path, df in ((f"{root}/{table}", rows), (f"{root}/rejects/{table}", cluster_by_part(rejects))):
                load_keyed(spark, df, path, [], df.columns, reset, unique=True, parts=parts)

        run_together(spark, *[partial(write, name) for name in names])
        candidates.unpersist()

    of_reviews = [name for name in tables if name != "product_embeddings"]
    of_products = [name for name in tables if name == "product_embeddings"]
    run_together(spark, *[
        partial(load, names, candidates)
        for names, candidates in ((of_reviews, part_candidates(encoded)), (of_products, part_product_candidates(distinct_product_text(encoded))))
        if names
    ])


def read_serving_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A served table, each key resolved to its earliest part."""
    schema = TABLE_SCHEMAS[table]
    return read_keyed(spark, f"{root.rstrip('/')}/{table}", TABLE_KEYS[table], schema.names, schema)


def read_serving_rejects(spark: SparkSession, root: str, tables: tuple[str, ...] = SERVING_TABLES) -> DataFrame:
    """Every row that was offered to a serving table and is not served, with the reason: counted by
    serving_table, part_no, user_id (null for products), asin and reason."""
    root = root.rstrip("/")
    rejects = [
        read_rejects(spark, f"{root}/rejects/{table}", f"{root}/{table}", TABLE_KEYS[table], TABLE_SCHEMAS[table])
        .select(F.lit(table).alias("serving_table"), "*")
        for table in tables
    ]
    return reduce(DataFrame.unionByName, rejects)


def reload_part(
    spark: SparkSession,
    reviews: DataFrame,
    items: DataFrame,
    part_no: int,
    root: str,
    encoder_factory: Callable[[], Encoder] | None = None,
) -> DataFrame:
    """Put a corrected part in place of its old version: merged rows, the four transformed datasets
    (with statistics fitted anew) and all serving tables, under ``root``. Other parts stay as they
    were. ``reviews`` holds the part's rows, maybe none. Returns the number of missing cells in
    its feature rows."""
    root = root.rstrip("/")
    merged = join_reviews_items(reviews.where(F.col("part_no") == part_no), items)
    write_one_part(merged, f"{root}/merged", part_no, "json", compression="gzip")
    full = transform_part(spark, read_merged_json(spark, f"{root}/merged"), part_no, f"{root}/cleaned")
    load_serving_tables(spark, full, f"{root}/serving", encoder_factory=encoder_factory, parts=[part_no])
    return count_null_cells(read_cleaned(spark, f"{root}/cleaned", part_no))


# --- raw dumps -------------------------------------------------------------------------------


def split_review_dump(spark: SparkSession, lines: DataFrame, out_root: str, n: int = PART_SIZE) -> DataFrame:
    """Validate raw dump lines, number the valid lines of '.jsonl.gz' files in (file, line)
    order and write them as gzip JSON Lines parts of ``n`` records, one folder per six-digit
    part number. Invalid lines are written to ``rejects`` with file name and line number.

    Returns the numbered valid lines: file_name, line_no, part_no, line.
    """
    out_root = out_root.rstrip("/")
    checkpoint_root(spark)
    # Cut the lineage once: the numbered lines feed both the part files and the result.
    numbered = assign_parts(valid_lines(lines), n).checkpoint(eager=True)
    (
        numbered.select(F.format_string("%06d", "part_no").alias("part_no"), "seq", "line")
        .repartition("part_no")
        .sortWithinPartitions("part_no", "seq")
        .drop("seq")
        .write.mode("overwrite")
        .option("compression", "gzip")
        .partitionBy("part_no")
        .text(f"{out_root}/parts")
    )
    rejected_lines(lines).write.mode("overwrite").parquet(f"{out_root}/rejects")
    return numbered.select("file_name", "line_no", "part_no", "line")


def ingest_review_dump(spark: SparkSession, lines: DataFrame, items: DataFrame, out_root: str, n: int = PART_SIZE) -> DataFrame:
    """From raw dump lines to merged rows: cut the valid lines into part files of ``n``
    (``parts``), report the others (``split/rejects``), and merge the reviews of the part files with
    product metadata (``merged``). Returns the merged row count of each part."""
    out_root = out_root.rstrip("/")
    split_review_dump(spark, lines, f"{out_root}/split", n)
    publish_part_files(spark, f"{out_root}/split/parts", f"{out_root}/parts")
    reviews = read_dump_parts(spark, f"{out_root}/parts").withColumn("file_modified_at", F.current_timestamp())
    return merge_job(spark, reviews, items, f"{out_root}/merged")
