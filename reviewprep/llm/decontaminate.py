"""Find and remove training documents that hold passages of a benchmark.

The benchmark's word windows become a hash set that every task has (or, if the benchmark is
too large for that, one side of a shuffled join). Each window of each document probes it, and
the words of every hit are compared. Only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewprep.llm.texts import count_words, find_grams, text_key, words_of

WINDOW = 10


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct word windows of ``benchmark`` (item_id, text): gram, length, and items,
    the ids that hold it. An item with fewer words than ``window`` is one window; an item
    without words has none. Null ids are left out of ``items``."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items.select("item_id", "words", F.explode(starts).alias("at"))
        .select("item_id", F.slice("words", F.col("at"), window).alias("words"))
        .groupBy(F.array_join("words", " ").alias("gram"), F.size("words").alias("length"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def covered_words(spans) -> F.Column:
    """How many words an array of (at, length) spans covers; overlaps count once."""
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).alias("end"))

    def add(so_far, span):
        end = span["at"] + span["length"]
        new = F.greatest(F.lit(0), end - F.greatest(span["at"], so_far["end"]))
        return F.struct((so_far["covered"] + new).alias("covered"), F.greatest(end, so_far["end"]).alias("end"))

    return F.aggregate(F.array_sort(spans), start, add, lambda end: end["covered"])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, any others): doc_id, text_key, n_words,
    n_hit (words inside a benchmark window), spans (at, length of each window found) and
    items (ids of the items found, as strings in order).

    A null or empty text has no words and no hits. Rows that repeat get equal results. An
    empty benchmark finds nothing.
    """
    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    hits = find_grams(
        rows.select("doc_id", "text_key", words_of(F.col("text")).alias("words")),
        ["doc_id", "text_key"], benchmark_windows(benchmark, window),
    )
    found = hits.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.collect_set(F.struct("at", "length")).alias("spans"), F.collect_set("items").alias("items")
    )
    found = found.select(
        "found_id", "found_key", "spans", covered_words(F.col("spans")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items")).cast("array<string>")).alias("items"),
    )
    counted = rows.select("doc_id", "text_key", count_words(F.col("text")).alias("n_words"))
    own = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return counted.join(found, own, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), "spans",
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no window of ``benchmark``."""
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col("doc_id").alias("key_id"), F.col("text").alias("key_text"))
    hits = find_grams(
        keyed.select("key_id", text_key(F.col("key_text")).alias("key"), words_of(F.col("key_text")).alias("words")),
        ["key_id", "key"], benchmark_windows(benchmark, window),
    ).select(F.col("key_id").alias("hit_id"), F.col("key").alias("hit_key")).distinct()
    hit = F.col("key_id").eqNullSafe(F.col("hit_id")) & (text_key(F.col("key_text")) == F.col("hit_key"))
    return keyed.join(hits, hit, "left_anti").select("row.*")
