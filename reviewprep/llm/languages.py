"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language (one to three letters, word ends
counting as a letter) by rank. A text is given the language whose ranks its own most frequent
n-grams are the least out of place in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 300
TEXTS_AT_ONCE = 64
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letter_grams(text: str | None) -> np.ndarray:
    """Every run of one to three letters of ``text`` in lower case, as numbers. Other signs
    part words; each word has a space on either side."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not words:
        return np.empty(0, np.int64)
    letters = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    pairs = letters[:-1] << 21 | letters[1:]
    return np.concatenate((letters[letters != 32], pairs, pairs[:-1] << 21 | letters[2:]))


def count_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all ``texts`` and their counts, a few texts in memory at a time."""
    parts = [np.unique(np.concatenate([letter_grams(text) for text in texts[i : i + TEXTS_AT_ONCE]]), return_counts=True)
             for i in range(0, len(texts), TEXTS_AT_ONCE)]
    grams, places = np.unique(np.concatenate([grams for grams, _ in parts]), return_inverse=True)
    return grams, np.bincount(places, np.concatenate([counts for _, counts in parts])).astype(np.int64)


def ranked_grams(text: str | None, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams of ``text``, the most frequent first."""
    grams, counts = np.unique(letter_grams(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, by rank, counted over all rows of
    ``docs`` (text, lang) that have a language. Only these profiles reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                texts = batch.column("text").take(pa.array(np.flatnonzero(langs == lang))).to_pylist()
                grams, counts = count_grams(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    counts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string"), "text").mapInArrow(
        count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def language_of(text: Column, profiles: dict[str, list[int]], size: int = PROFILE) -> Column:
    """A struct of lang and score for each text.

    The score, from 0 to 1, is how much nearer the best profile is than the next (with one
    profile: how near it is). A text that is null or has no letter is ``und`` with score 0.
    Equally near profiles go to the first by name, with score 0, also if a text shares no n-gram
    with any.
    """
    names = sorted(profiles)
    grams = [np.array(profiles[name], np.int64) for name in names]
    orders = [np.argsort(x) for x in grams]
    ordered = [x[order] for x, order in zip(grams, orders)]

    def distance(own: np.ndarray, known: np.ndarray, ranks: np.ndarray) -> float:
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        apart = np.where(known[at] == own, np.minimum(np.abs(ranks[at] - np.arange(len(own))), size), size)
        return float(apart.sum()) / (size * len(own))

    def judge(text: str | None) -> tuple[str, float]:
        own = ranked_grams(text, size)
        lettered = len(own) and any(map(str.isalpha, text))  # signs such as ½ and ① are part of words, but no letters
        far = [distance(own, known, ranks) for known, ranks in zip(ordered, orders)] if lettered else []
        if not far:
            return UNKNOWN, 0.0
        best = int(np.argmin(far))
        rest = min(far[:best] + far[best + 1 :], default=1.0)
        return names[best], (rest - far[best]) / rest if rest else 0.0

    @F.pandas_udf("lang string, score double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(text) for text in texts], columns=["lang", "score"])

    return judged(text)
