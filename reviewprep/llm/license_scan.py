"""Find license phrases and notices in documents.

The hashes of all word pairs of the notices, and of all word triples (or of a whole shorter
phrase) of the phrases, are looked up in the documents. A phrase is found where all its triples
stand on one diagonal "place in the document minus place in the wording". A pair of a notice
only says where to look: the notice is found if enough of its words stand around there, the
words that name the license among them. Every notice keeps a pair with as many words
changed as that allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.llm.license_templates import NOTICES, PHRASES
from reviewprep.llm.texts import count_words, find_grams, text_key, words_of

PHRASE_GRAM, NOTICE_GRAM = 3, 2
# The words of a notice may stand so many places before its start or after its end.
REACH = 3
LEAST_SHARE = 0.7


def wordings(spark: SparkSession, phrases: dict[str, str] | None = None,
             notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """The wordings as rows: wording (a number), label, exact (a phrase to be counted), text."""
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    rows = [(label, True, text) for text, label in phrases.items()] + [(label, False, text) for label, text in notices]
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], "wording int, label string, exact boolean, text string"
    )


def wording_grams(sought: DataFrame) -> DataFrame:
    """Each word n-gram of each wording: gram, length, wording, label, exact, place, n_grams
    (of its wording), wanted (the words of its wording) and naming (those that its label has too)."""
    words = sought.select("wording", "label", "exact", words_of(F.col("text")).alias("wanted")).where(F.size("wanted") > 0)
    words = words.withColumn("gram_words", F.when(F.col("exact"), PHRASE_GRAM).otherwise(NOTICE_GRAM))
    places = F.sequence(F.lit(0), F.greatest(F.size("wanted") - F.col("gram_words"), F.lit(0)))
    return words.select("*", F.size(places).alias("n_grams"), F.explode(places).alias("place")).select(
        F.array_join(F.slice("wanted", F.col("place") + 1, F.col("gram_words")), " ").alias("gram"),
        F.least(F.size("wanted"), F.col("gram_words")).alias("length"), "wording", "label", "exact", "place", "n_grams",
        "wanted", F.array_intersect("wanted", words_of(F.col("label"))).alias("naming"),
    )


def word_pairs(words: Column) -> Column:
    """Each word of ``words`` but the last with the one after it."""
    return F.transform(F.slice(words, 1, F.size(words) - 1), lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1)))


def scan_licenses(docs: DataFrame, sought: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, any others): doc_id, n_words, n_base
    (places of exact phrases), first_word and last_word (smallest and largest start of these),
    base_labels and labels (labels of phrases, and of all wordings found, as sorted arrays)
    and score (the largest share of a wording found, less for each pair of its words that is
    parted; 1 for a phrase, 0 without a find).

    A null or empty text has no words and no finds. Rows that repeat get equal results.
    """
    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    keys = ["doc_id", "text_key"]
    words = rows.select(*keys, words_of(F.col("text")).alias("words")).withColumn("text_words", F.col("words"))
    votes = find_grams(words, [*keys, "text_words"], wording_grams(sought)).withColumn("start", F.col("at") - F.col("place"))
    # Only functions that Spark compiles may see a whole text here: before others, it buffers the
    # rows of all places of a text, each with the text.
    first = F.greatest(F.col("start") - REACH, F.lit(0))
    around = F.slice("text_words", first + 1, F.col("start") + F.size("wanted") + REACH - first)
    votes = votes.withColumn("around", F.when(~F.col("exact"), around)).drop("text_words")
    enough = F.size(F.array_except("wanted", "around")) <= (1 - LEAST_SHARE) * F.size("wanted")
    named = F.size(F.array_except("naming", "around")) == 0
    lost_pairs = F.size(F.array_except(word_pairs(F.col("wanted")), word_pairs(F.col("around"))))
    spans = (
        votes.where(F.col("exact") | (enough & named))
        .groupBy(*keys, "wording", "label", "exact", "n_grams", "start")
        .agg(F.size(F.collect_set("place")).alias("found"), F.first("wanted").alias("wanted"), F.first("around").alias("around"))
        .where(~F.col("exact") | (F.col("found") == F.col("n_grams")))
        .withColumn("share", F.when(F.col("exact"), 1.0).otherwise(1 - lost_pairs / F.size("wanted")))
    )
    phrase_start = F.when(F.col("exact"), F.col("start").cast("long"))
    found = spans.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.count(phrase_start).alias("n_base"), F.min(phrase_start).alias("first_word"), F.max(phrase_start).alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"), F.max("share").alias("score"),
    )
    own = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    none = F.array().cast("array<string>")
    return rows.select(*keys, count_words(F.col("text")).alias("n_words")).join(found, own, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
