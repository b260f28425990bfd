"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and returns a DataFrame;
all but the last return the columns of ``documents``. ``run`` writes what a stage returns as
Parquet and gives the next one that table, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.llm.decontaminate import remove_contaminated
from reviewprep.llm.languages import UNKNOWN, language_of, learn_profiles
from reviewprep.llm.line_dedup import drop_repeated_lines
from reviewprep.llm.near_duplicates import near_duplicates
from reviewprep.llm.packing import pack_documents
from reviewprep.llm.queries import tokenizer_path
from reviewprep.session import new_work_dir
from reviewprep.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; those without a letter go. One that is like none of the languages
    labelled in the corpus stays."""
    return docs.where(language_of(F.col("text"), learn_profiles(docs))["lang"] != UNKNOWN)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat in the corpus; those left without text go."""
    left = drop_repeated_lines(docs).where(F.trim(F.translate("text", "\n", " ")) != "")
    return left.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, by five-word shingles."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("languages", keep_known_languages),
    ("repeated_lines", drop_lines),
    ("near_copies", drop_near_copies),
    ("benchmark_texts", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns what the last one made."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
