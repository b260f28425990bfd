"""The corpus operators as named queries over a folder of tables.

Each takes (spark, folder) and returns a DataFrame over whole tables. They read ``documents``,
``benchmark``, ``embeddings`` or ``pages`` and shape an operator's result into flat columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewprep.llm.conversations import repair_report
from reviewprep.llm.decontaminate import contamination
from reviewprep.llm.languages import language_of, learn_profiles
from reviewprep.llm.license_scan import scan_licenses, wordings
from reviewprep.llm.line_dedup import drop_repeated_lines
from reviewprep.llm.manifest import build_manifest, row_digest
from reviewprep.llm.mixing import mix_sources
from reviewprep.llm.near_duplicates import near_duplicates
from reviewprep.llm.packing import pack_documents
from reviewprep.llm.page_text import extract_main_text, train_page_model
from reviewprep.llm.shards import assign_shards
from reviewprep.llm.token_counts import count_section_tokens
from reviewprep.llm.vector_search import exact_top_k
from reviewprep.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document, encoded as part of the whole document."""
    return count_section_tokens(read_table(spark, folder, "documents"), tokenizer_path())


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices found in each document."""
    found = scan_licenses(read_table(spark, folder, "documents"), wordings(spark))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near equal bytes, copies kept together."""
    placed = assign_shards(read_table(spark, folder, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector by integer inner product."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = ~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and of which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document, by four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that repeat elsewhere in the corpus."""
    docs = read_table(spark, folder, "documents").withColumn("n_chars", F.length("text").cast("long"))
    return drop_repeated_lines(docs).select("doc_id", "text", (F.col("n_chars") - F.length("text")).alias("n_removed"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_of(F.col("text"), learn_profiles(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    text = extract_main_text(F.col("html"), train_page_model())
    return read_table(spark, folder, "pages").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half corpora takes. Sources weigh 5, 2
    and 1 in turn, by name, and none is passed over more than twice."""
    docs = read_table(spark, folder, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1  # a row a source
    weights = docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, (5, 2, 1))), place % 3).alias("weight"))
    mixed = mix_sources(docs, weights, share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def verified_documents(docs: DataFrame, text_found: Column) -> DataFrame:
    """The manifest of ``docs``, each row's proof as a hash, and whether the row fits the manifest
    with the text that was found."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    found = F.when(~text_found.eqNullSafe(F.col("text")), row_digest(*fields, text_found))
    sides = F.transform("proof", lambda side: F.concat(side["left"], side["right"]))
    return build_manifest(docs, row_digest(*fields, F.col("text")), found).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(sides, ""), 256).alias("proof_sha256"), "folded_root", "verified")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of each of ``conversations`` (conv_id, repeats allowed), also of those without
    any turns left in ``turns``."""
    report = repair_report(turns).withColumnRenamed("conv_id", "repaired")
    nothing = {c: F.lit(0).cast("long") for c in report.columns[1:7]} | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return conversations.distinct().join(report, F.col("conv_id").eqNullSafe(F.col("repaired")), "left").select(
        "conv_id", *[F.coalesce(c, empty).alias(c) for c, empty in nothing.items()])
