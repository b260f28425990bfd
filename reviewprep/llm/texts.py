"""Column helpers shared by the corpus operators: words, row keys and word windows."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewprep.session import new_work_dir

# Words are runs of ASCII letters, digits and any character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A broadcast side may have this many rows at most; a larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words_of(text: Column) -> Column:
    """The lower-case words of ``text`` in order; no words for a null text."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def count_words(text: Column) -> Column:
    """How many words ``words_of`` finds, without building them."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    """A hash that, beside a row's id, names the row's text. It is never null, so rows with a
    null id, or with one id and several texts, still meet their own results in a join."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared working folder, so that a lost executor costs one step.

    Unlike ``checkpoint()``, it gives the next plan the size of the files. An estimate carried
    through every step of a loop of joins multiplies until planning takes longer than the work.
    """
    path = new_work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has ``BROADCAST_ROWS`` rows at most, else unmarked."""
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def gram_hash(words: Column, at: Column, length: int) -> Column:
    """Hash of the ``length`` words from place ``at``."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(length)])


def find_grams(docs: DataFrame, keys: list[str], grams: DataFrame) -> DataFrame:
    """Every place where the words of a gram stand in a document.

    ``docs`` has the columns ``keys`` and ``words``. ``grams`` has ``gram`` (its words, one
    space between), ``length`` (their number) and any other columns, which come along. The
    windows of all documents are hashed where they are read and probe the grams' hashes; the
    words themselves decide. Returns ``keys``, ``at`` (from 0) and the columns of ``grams``.
    """
    grams = grams.where("length > 0")
    lengths, rows = [], 0
    for row in grams.groupBy("length").count().collect():  # as many rows as there are lengths
        lengths.append(row["length"])
        rows += row["count"]
    if not lengths:
        lengths = [1]
    parts = F.split("gram", " ")
    hashed = reduce(
        lambda chosen, n: chosen.when(F.col("length") == n, gram_hash(parts, F.lit(0), n)),
        lengths, F.when(F.lit(False), F.lit(0).cast("long")),
    )
    places = docs.select(*keys, "words", F.posexplode("words").alias("at", "first"))
    window = [F.struct(F.lit(n).alias("n"), gram_hash(F.col("words"), F.col("at"), n).alias("h")) for n in lengths]
    if len(window) == 1:
        places = places.select(*keys, "words", "at", gram_hash(F.col("words"), F.col("at"), lengths[0]).alias("h"))
    else:
        places = places.select(*keys, "words", "at", F.inline(F.array(*window)).alias("n", "h")).drop("n")
    sought = small_side(grams.withColumn("gram_h", hashed), rows)
    # The length comes from the grams' side, so the words are only compared where hashes meet.
    same = F.array_join(F.slice("words", F.col("at") + 1, F.col("length")), " ") == F.col("gram")
    return places.join(sought, (F.col("h") == F.col("gram_h")) & same).drop("words", "h", "gram_h")
