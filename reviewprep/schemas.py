"""Schemas, column orders, defaults and the fixed category list of the review tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Review records as the JSON Lines files carry them.
REVIEW_IMAGE = T.StructType(
    [
        T.StructField("small_image_url", T.StringType()),
        T.StructField("medium_image_url", T.StringType()),
        T.StructField("large_image_url", T.StringType()),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("rating", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("images", T.ArrayType(REVIEW_IMAGE)),
        T.StructField("asin", T.StringType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("helpful_vote", T.LongType()),
    ]
)

# Product metadata records: the fixed 14-field nested schema.
ITEM_IMAGE = T.StructType(
    [
        T.StructField("thumb", T.StringType()),
        T.StructField("large", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("hi_res", T.StringType()),
    ]
)

ITEM_DETAILS = T.StructType(
    [
        T.StructField("Package Dimensions", T.StringType()),
        T.StructField("Item Weight", T.StringType()),
        T.StructField("Manufacturer", T.StringType()),
        T.StructField("Date First Available", T.StringType()),
        T.StructField("Brand", T.StringType()),
        T.StructField("Color", T.StringType()),
        T.StructField("Age Range (Description)", T.StringType()),
    ]
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("parent_asin", T.StringType()),
        T.StructField("main_category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("average_rating", T.DoubleType()),
        T.StructField("rating_number", T.LongType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("description", T.ArrayType(T.StringType())),
        T.StructField("price", T.StringType()),
        T.StructField("images", T.ArrayType(ITEM_IMAGE)),
        T.StructField("videos", T.ArrayType(T.StringType())),
        T.StructField("store", T.StringType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("details", ITEM_DETAILS),
        T.StructField("bought_together", T.StringType()),
    ]
)

# Columns the jobs never use, removed before the join.
ITEM_UNUSED = ("images", "videos", "details")
REVIEW_UNUSED = ("title", "images")

ITEM_KEPT = [f.name for f in ITEM_SCHEMA.fields if f.name not in ITEM_UNUSED]

# Review side of a merged row, in merged column order (after part_no and parent_asin).
REVIEW_MERGED = [
    "asin",
    "helpful_vote",
    "rating",
    "text",
    "timestamp",
    "user_id",
    "verified_purchase",
]

# Product side of a merged row, in merged column order.
ITEM_MERGED = [
    "main_category",
    "title",
    "average_rating",
    "rating_number",
    "features",
    "description",
    "price",
    "store",
    "categories",
    "bought_together",
]

MERGED_COLUMNS = ["part_no", "parent_asin", *REVIEW_MERGED, *ITEM_MERGED]

# Defaults for missing values of merged rows.
TEXT_DEFAULTS = {
    "title": "No title",
    "store": "Unknown Store",
    "main_category": "unspecified",
    "text": "No comment",
}
NO_DESCRIPTION = "No description"

PREPARED_COLUMNS = [
    "part_no",
    "parent_asin",
    "asin",
    "helpful_vote",
    "rating",
    "text",
    "user_id",
    "verified_purchase",
    "main_category",
    "title",
    "average_rating",
    "rating_number",
    "description",
    "price",
    "store",
    "year",
    "month",
]

CLEANED_TEXT_COLUMNS = ["text", "description", "title", "store", "main_category"]

CLEANED_COLUMNS = [
    "part_no",
    "parent_asin",
    "asin",
    "helpful_vote",
    "rating",
    "text",
    "user_id",
    "verified_purchase",
    "main_category",
    "average_rating",
    "rating_number",
    "price",
    "store",
    "year",
    "month",
    "product_information",
]

# The 17 category indicator suffixes of the serving table, in serving order. The cleaned
# category value is the suffix with spaces in place of underscores.
CATEGORY_SUFFIXES = [
    "all_beauty",
    "all_electronics",
    "amazon_fashion",
    "amazon_home",
    "arts_crafts_sewing",
    "cell_phones_accessories",
    "computers",
    "grocery",
    "health_personal_care",
    "industrial_scientific",
    "movies_tv",
    "office_products",
    "pet_supplies",
    "sports_outdoors",
    "tools_home_improvement",
    "toys_games",
    "unspecified",
]

INDICATOR_COLUMNS = [f"main_category_{s}" for s in CATEGORY_SUFFIXES]

ENCODED_COLUMNS = [
    "part_no",
    "asin",
    "average_rating",
    "helpful_vote",
    "parent_asin",
    "rating",
    "store",
    "user_id",
    "year",
    "month",
    "text",
    "product_information",
    "std_price",
    "std_rating_number",
    *INDICATOR_COLUMNS,
    "verified_purchase",
]

TEXT_COLUMNS = ("text", "product_information")

FEATURE_COLUMNS = [c for c in ENCODED_COLUMNS if c not in TEXT_COLUMNS]

# The 29-column review feature serving table, with its SQL-facing types.
SERVING_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("average_rating", T.DoubleType()),
        T.StructField("helpful_vote", T.IntegerType()),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("store", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("std_price", T.DoubleType()),
        T.StructField("std_rating_number", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS],
        T.StructField("verified_purchase", T.IntegerType()),
    ]
)
SERVING_FEATURE_COLUMNS = [f.name for f in SERVING_FEATURE_SCHEMA.fields]

REVIEW_KEY = ["user_id", "asin"]
PRODUCT_KEY = ["asin"]

# Order that picks one encoded row per reviewer and product: earliest part first, then these
# columns, then every remaining column in serving order. Nulls sort first.
REVIEW_RANK_COLUMNS = [
    "part_no",
    "year",
    "month",
    "rating",
    "helpful_vote",
    "verified_purchase",
    "text",
    *[
        c
        for c in SERVING_FEATURE_COLUMNS
        if c not in ("year", "month", "rating", "helpful_vote", "verified_purchase")
    ],
    "product_information",
]

# Serving limits: key lengths in characters and the embedding width.
ASIN_MAX_CHARS = 15
REVIEW_MAX_CHARS = 30
EMBEDDING_DIM = 384

# Raw review part files: 'reviews_part_' + six digits + '.jsonl.gz'.
PART_FILE_REGEX = r"^reviews_part_([0-9]{6})\.jsonl\.gz$"
PART_FILE_GLOB = "reviews_part_[0-9][0-9][0-9][0-9][0-9][0-9].jsonl.gz"
PART_SIZE = 65000
