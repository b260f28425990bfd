"""Named queries over a folder of review tables (reviews, product_meta, review_lines,
scaler_stats). Each takes ``(spark, folder)`` and returns a DataFrame.

Queries that stand for a job (merge, transform, load, split) run that job, writing under a
fresh folder of the session's checkpoint root, and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.functions.numbers import encode_flag, parse_price
from reviewprep.functions.text import first_description as first_description_col
from reviewprep.functions.text import normalize_category as normalize_category_col
from reviewprep.functions.text import normalize_text as normalize_text_col
from reviewprep.functions.time import epoch_ms_to_timestamp as epoch_ms_col
from reviewprep.functions.time import utc_month, utc_year
from reviewprep.functions.vectors import placeholder_vector, vector_literal as vector_literal_col
from reviewprep.operators import encode as enc
from reviewprep.operators import history, keys, merge, prepare, split
from reviewprep.operators.embed import PlaceholderEncoder, StoredModelEncoder, embed_in_batches, spread_for_compute
from reviewprep.operators.predict import predict_ratings
from reviewprep.operators.similar import similar_texts
from reviewprep.operators.trends import category_trends as monthly_trends
from reviewprep.plans import jobs
from reviewprep.schemas import (
    ENCODED_COLUMNS,
    FEATURE_COLUMNS,
    PRODUCT_KEY,
    SERVING_FEATURE_COLUMNS,
)
from reviewprep.session import new_work_dir, set_job_conf
from reviewprep.sinks.files import read_merged_json, write_merged_json, write_parquet_parts
from reviewprep.sinks.serving import load_keyed
from reviewprep.sources.tables import read_items_table, read_reviews_table, read_table, review_part_rows


# --- shared inputs ---------------------------------------------------------------------------


def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_items_table(spark, folder)


def merged_rows(spark: SparkSession, folder: str) -> DataFrame:
    set_job_conf(spark)
    return merge.merge_reviews_items(_reviews(spark, folder), _items(spark, folder))


def prepared_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.prepare_reviews(merged_rows(spark, folder))


def cleaned_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.clean_reviews(prepared_rows(spark, folder))


def encoded_rows(spark: SparkSession, folder: str) -> DataFrame:
    return enc.encode_features(cleaned_rows(spark, folder))


def _lowest_part(spark: SparkSession, folder: str) -> int:
    row = review_part_rows(_reviews(spark, folder)).agg(F.min("part_no")).first()
    return int(row[0]) if row and row[0] is not None else 1


# --- merge -----------------------------------------------------------------------------------


def join_reviews_items(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of part files inner-joined to product metadata on parent_asin."""
    return merged_rows(spark, folder)


def prune_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Product metadata without images, videos and details."""
    return merge.prune_items(_items(spark, folder))


def merge_reviews_items(spark: SparkSession, folder: str) -> DataFrame:
    """Run the merge job (gzip JSON Lines per part) and return the merged rows written."""
    out = new_work_dir(spark, "merged")
    jobs.merge_job(spark, _reviews(spark, folder), _items(spark, folder), out)
    return read_merged_json(spark, out)


def count_per_part(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows per part file (0 for a part with no matching product)."""
    reviews = _reviews(spark, folder)
    return merge.count_per_part(merge.part_files(reviews), merged_rows(spark, folder))


def select_part(spark: SparkSession, folder: str, part_no: int | None = None) -> DataFrame:
    """Merged rows of one part (by default the lowest part number present)."""
    n = _lowest_part(spark, folder) if part_no is None else part_no
    return merged_rows(spark, folder).where(F.col("part_no") == n)


# --- prepare and clean -----------------------------------------------------------------------


def require_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.require_timestamp(merged_rows(spark, folder))


def require_asin_price(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.require_asin_price(merged_rows(spark, folder))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.fill_defaults(merged_rows(spark, folder))


def prepare_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return prepared_rows(spark, folder)


def clean_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.clean_text_columns(prepared_rows(spark, folder))


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_rows(spark, folder)


# --- encode ----------------------------------------------------------------------------------


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    return encoded_rows(spark, folder)


def fit_scaler(spark: SparkSession, folder: str) -> DataFrame:
    return enc.scaler_table(enc.fit_scaler(cleaned_rows(spark, folder)))


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return enc.fit_vocabulary(cleaned_rows(spark, folder))


def _zscores(scored: DataFrame, by: list[str]) -> DataFrame:
    return scored.select(*by, "price", "rating_number", "std_price", "std_rating_number").distinct()


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Per-part z-scores of each distinct (part_no, price, rating_number)."""
    cleaned = cleaned_rows(spark, folder)
    return _zscores(enc.standardize(cleaned, enc.fit_scaler(cleaned, "part_no"), "part_no"), ["part_no"])


def standardize_global(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores with statistics fitted over all parts together."""
    cleaned = cleaned_rows(spark, folder)
    return _zscores(enc.standardize(cleaned, enc.fit_scaler(cleaned, None), None), [])


def standardize_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores with previously saved statistics."""
    cleaned = cleaned_rows(spark, folder)
    return _zscores(enc.standardize_saved(cleaned, read_table(spark, folder, "scaler_stats")), [])


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 fixed indicators of each distinct cleaned category."""
    cats = cleaned_rows(spark, folder).select("main_category").distinct()
    return cats.select("main_category", *enc.one_hot("main_category"))


def one_hot_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with indicators from each part's own vocabulary."""
    return enc.one_hot_fitted(cleaned_rows(spark, folder))


def conform_features(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct feature rows encoded with per-part vocabularies, fitted by name to the 29
    serving columns (then distinct again per part, as rows that differed only in indicators
    outside the fixed 17 become equal)."""
    fitted = enc.encode_features_fitted(cleaned_rows(spark, folder))
    features = fitted.drop("text", "product_information").distinct()
    conformed = enc.conform_features(features, keep=("part_no",))
    return conformed.distinct().select(*SERVING_FEATURE_COLUMNS)


def encode_flag_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct verified_purchase value of the part files and its 1/0 flag."""
    rows = review_part_rows(_reviews(spark, folder)).select("verified_purchase").distinct()
    return rows.select("verified_purchase", encode_flag("verified_purchase").alias("flag"))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return enc.assemble_features(encoded_rows(spark, folder))


# --- split -----------------------------------------------------------------------------------


def distinct_review_text(spark: SparkSession, folder: str) -> DataFrame:
    return split.distinct_review_text(encoded_rows(spark, folder))


def distinct_product_text(spark: SparkSession, folder: str) -> DataFrame:
    return split.distinct_product_text(encoded_rows(spark, folder))


def distinct_features(spark: SparkSession, folder: str) -> DataFrame:
    return split.distinct_features(encoded_rows(spark, folder))


def count_null_cells(spark: SparkSession, folder: str) -> DataFrame:
    return split.count_null_cells(split.distinct_features(encoded_rows(spark, folder)))


# --- transform jobs --------------------------------------------------------------------------


def transform_all_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform over every part and return the full dataset written."""
    return jobs.transform_all_parts(spark, merged_rows(spark, folder), new_work_dir(spark, "cleaned"))


def transform_part(spark: SparkSession, folder: str, part_no: int | None = None) -> DataFrame:
    """Run the transform for one part (by default the lowest part number present)."""
    n = _lowest_part(spark, folder) if part_no is None else part_no
    return jobs.transform_part(spark, merged_rows(spark, folder), n, new_work_dir(spark, "cleaned"))


def read_cleaned(spark: SparkSession, folder: str, part_no: int | None = None) -> DataFrame:
    """Transform one part, then read its feature dataset back."""
    n = _lowest_part(spark, folder) if part_no is None else part_no
    root = new_work_dir(spark, "cleaned")
    jobs.transform_part(spark, merged_rows(spark, folder), n, root)
    return jobs.read_cleaned(spark, root, n, "features").select(*FEATURE_COLUMNS)


def write_cleaned_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four datasets of all parts and read the full dataset back."""
    root = new_work_dir(spark, "cleaned")
    jobs.write_transform_outputs(spark, encoded_rows(spark, folder), root)
    return spark.read.parquet(f"{root}/full").select(*ENCODED_COLUMNS)


def write_merged_json_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write merged rows as gzip JSON Lines per part and read them back."""
    out = new_work_dir(spark, "merged")
    write_merged_json(merged_rows(spark, folder), out)
    return read_merged_json(spark, out)


# --- keys and serving ------------------------------------------------------------------------


def key_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return keys.key_rejects(encoded_rows(spark, folder))


def _serving_root(spark: SparkSession, folder: str, tables: tuple[str, ...], reset: bool = True) -> str:
    root = new_work_dir(spark, "serving")
    jobs.load_serving_tables(spark, encoded_rows(spark, folder), root, reset=reset, tables=tables)
    return root


def load_review_product_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Load the 29-column feature table over all parts and read it back."""
    root = _serving_root(spark, folder, ("review_product_metadata",))
    return jobs.read_serving_table(spark, root, "review_product_metadata")


def load_product_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    root = _serving_root(spark, folder, ("product_embeddings",))
    return jobs.read_serving_table(spark, root, "product_embeddings")


def load_review_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    root = _serving_root(spark, folder, ("review_embeddings",))
    return jobs.read_serving_table(spark, root, "review_embeddings")


def reset_or_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feature table part by part in number order: part one resets, later parts
    append. Ends equal to a load of all parts."""
    root = new_work_dir(spark, "serving")
    rows, path = encoded_rows(spark, folder), new_work_dir(spark, "encoded")
    parts = write_parquet_parts(rows, path)
    # Each load reads the folder of its own part only.
    encoded = spark.read.schema(rows.schema).parquet(path)
    for i, p in enumerate(parts):
        jobs.load_serving_tables(spark, encoded.where(F.col("part_no") == p), root, reset=(i == 0),
                                 tables=("review_product_metadata",))
    return jobs.read_serving_table(spark, root, "review_product_metadata")


def append_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """One product text per asin (first part wins), appended twice to show the second append
    adds nothing."""
    texts = split.distinct_product_text(encoded_rows(spark, folder))
    path = f"{new_work_dir(spark, 'serving')}/product_text"
    for _ in range(2):
        load_keyed(spark, texts, path, PRODUCT_KEY, ["part_no", "product_information"])
    stored = spark.read.parquet(path)
    return keys.pick_winners(stored, PRODUCT_KEY, ["part_no", "product_information"]).select(
        "asin", "part_no", "product_information"
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user_id, asin, text) with their placeholder vectors, checked against the
    serving rules; reason is null when a row passes."""
    rows = spread_for_compute(encoded_rows(spark, folder).select("user_id", "asin", "text").distinct())
    checked = keys.check_constraints(rows.withColumn("_v", placeholder_vector("text")), "user_id", "asin", "_v")
    return checked.select("user_id", "asin", "text", "reason")


def preview_products(spark: SparkSession, folder: str) -> DataFrame:
    return load_product_embeddings(spark, folder).select("asin", "product_information").orderBy("asin").limit(5)


def preview_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return (
        load_review_embeddings(spark, folder)
        .select("reviewerid", "asin", "reviewtext")
        .orderBy("reviewerid", "asin")
        .limit(5)
    )


def preview_features(spark: SparkSession, folder: str) -> DataFrame:
    return (
        load_review_product_metadata(spark, folder)
        .orderBy("user_id", "asin")
        .limit(5)
        .select("asin", "average_rating", "helpful_vote", "parent_asin", "rating")
    )


# --- scalar functions over whole tables --------------------------------------------------------


def epoch_ms_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    rows = review_part_rows(_reviews(spark, folder)).where(F.col("timestamp").isNotNull())
    return rows.select("user_id", "asin", "timestamp", epoch_ms_col("timestamp").alias("review_time"))


def year_month(spark: SparkSession, folder: str) -> DataFrame:
    ts = review_part_rows(_reviews(spark, folder)).where(F.col("timestamp").isNotNull()).select("timestamp").distinct()
    return ts.select("timestamp", utc_year("timestamp").alias("year"), utc_month("timestamp").alias("month"))


def first_description(spark: SparkSession, folder: str) -> DataFrame:
    return _items(spark, folder).select("parent_asin", first_description_col("description").alias("description_text"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    texts = _reviews(spark, folder).where(F.col("text").isNotNull()).select("text").distinct()
    return texts.select("text", normalize_text_col("text").alias("clean_text"))


def product_information(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.product_information(_items(spark, folder), fallback=False)


def product_information_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.product_information(_items(spark, folder), fallback=True)


def normalize_category(spark: SparkSession, folder: str) -> DataFrame:
    cats = _items(spark, folder).where(F.col("main_category").isNotNull()).select("main_category").distinct()
    return cats.select("main_category", normalize_category_col("main_category").alias("category"))


def parse_price_query(spark: SparkSession, folder: str) -> DataFrame:
    prices = _items(spark, folder).where(F.col("price").isNotNull()).select("price").distinct()
    return prices.select("price", parse_price("price").alias("price_value"))


def vector_literal(spark: SparkSession, folder: str) -> DataFrame:
    codes = spread_for_compute(_items(spark, folder).where(F.col("parent_asin").isNotNull()).select("parent_asin").distinct())
    return codes.select("parent_asin", vector_literal_col(placeholder_vector("parent_asin")).alias("literal"))


def placeholder_embedding(spark: SparkSession, folder: str) -> DataFrame:
    texts = spread_for_compute(encoded_rows(spark, folder).select("text").distinct())
    return texts.select("text", placeholder_vector("text").alias("embedding"))


def embed_in_batches_query(spark: SparkSession, folder: str) -> DataFrame:
    """Review texts embedded by an encoder in calls of at most 200 texts (placeholder encoder)."""
    rows = spread_for_compute(split.distinct_review_text(encoded_rows(spark, folder)))
    return embed_in_batches(rows, "text", "embedding", PlaceholderEncoder())


# --- raw files and lines -----------------------------------------------------------------------


def read_items(spark: SparkSession, folder: str) -> DataFrame:
    return _items(spark, folder)


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_reviews_table(spark, folder)


def scan_parts(spark: SparkSession, folder: str) -> DataFrame:
    return merge.part_files(_reviews(spark, folder))


def split_review_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Run the dump splitter (gzip parts of 65,000 valid records) and return the numbered lines."""
    lines = read_table(spark, folder, "review_lines")
    return jobs.split_review_dump(spark, lines, new_work_dir(spark, "dump"))


# --- reports ---------------------------------------------------------------------------------


def serving_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Per serving table, part and reason, how many rows a load over all parts rejects: null
    or repeated keys, and ids longer than the serving columns allow."""
    encoded = encoded_rows(spark, folder)
    by_key = keys.key_rejects(encoded).select("part_no", "reason")
    winners = keys.review_winners(encoded)
    too_long = winners.select(
        "part_no", keys.constraint_reason(F.col("user_id"), F.col("asin")).alias("reason")
    ).where(F.col("reason").isNotNull())
    texts = split.distinct_product_text(encoded)
    product_long = keys.product_winners(texts).select(
        "part_no", keys.constraint_reason(None, F.col("asin")).alias("reason")
    ).where(F.col("reason").isNotNull())
    product_dupes = keys.product_key_rejects(texts).select("part_no", "reason")
    tagged = (
        by_key.withColumn("table", F.lit("review_product_metadata"))
        .unionByName(by_key.unionByName(too_long).withColumn("table", F.lit("review_embeddings")))
        .unionByName(product_dupes.unionByName(product_long).withColumn("table", F.lit("product_embeddings")))
    )
    return tagged.groupBy("table", "part_no", "reason").agg(F.count(F.lit(1)).alias("rows"))



def part_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per part file, how many review rows survive each step from raw rows to encoded rows."""
    reviews = _reviews(spark, folder)
    items = _items(spark, folder)
    files = merge.part_files(reviews).select("part_no", "review_rows")
    part_reviews = review_part_rows(reviews)
    known = items.where(F.col("parent_asin").isNotNull()).select("parent_asin").distinct()
    with_product = part_reviews.join(known, "parent_asin", "left_semi").groupBy("part_no").agg(
        F.count(F.lit(1)).alias("_with_product")
    )
    merged = merge.join_reviews_items(part_reviews, items)
    has_ts = F.col("timestamp").isNotNull()
    complete = F.col("asin").isNotNull() & parse_price("price").isNotNull()
    steps = merged.groupBy("part_no").agg(
        F.count(F.lit(1)).alias("merged_rows"),
        F.count_if(~has_ts).alias("no_timestamp"),
        F.count_if(has_ts & ~complete).alias("no_asin_or_price"),
        F.count_if(has_ts & complete).alias("kept_rows"),
    )
    report = files.join(with_product, "part_no", "left").join(steps, "part_no", "left")
    zero = F.lit(0).cast("long")
    return report.select(
        "part_no",
        F.col("review_rows").cast("long").alias("review_rows"),
        (F.col("review_rows") - F.coalesce("_with_product", zero)).cast("long").alias("no_product"),
        *[F.coalesce(c, zero).cast("long").alias(c) for c in ("merged_rows", "no_timestamp", "no_asin_or_price", "kept_rows")],
    )


# --- further uses of the reviews and the feature table ------------------------------------------


def ingest_review_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Turn the raw dump into part files and merge those; return the merged rows."""
    set_job_conf(spark)
    out = new_work_dir(spark, "ingest")
    jobs.ingest_review_dump(spark, read_table(spark, folder, "review_lines"), _items(spark, folder), out)
    return read_merged_json(spark, f"{out}/merged")


def history_features(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each review's user and product before it."""
    return history.history_features(review_part_rows(_reviews(spark, folder)))


def category_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, verified purchases and ratings by product category and month."""
    return monthly_trends(load_review_product_metadata(spark, folder))


def predict_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of the reviews since 2021, predicted from what earlier ones teach."""
    return predict_ratings(load_review_product_metadata(spark, folder), 2021)


def embed_text_onnx(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct product text with its embedding by the stored sentence model."""
    texts = spread_for_compute(encoded_rows(spark, folder).select("product_information").distinct())
    return embed_in_batches(texts, "product_information", "embedding", StoredModelEncoder(read_table(spark, folder, "sentence_model")))


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar other product texts of each product text."""
    return similar_texts(embed_text_onnx(spark, folder), "product_information", "embedding")


__all__ = [name for name in dir() if not name.startswith("_")]
