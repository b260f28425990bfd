import os

import pytest

SCHEMA = "doc_id long, text string, lang string, words string, at int, h long, shard int, component_id long, lot int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with further columns named like those the
    operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, text, "en", "x", 1, 2, 3, 4, 5) for i, text in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Made-up rows: nulls, blanks, repeated rows, one very long text."""
    long = " ".join(f"word{i % 977} x{i}" for i in range(30_000))
    return make_docs([(1, None), (2, ""), (3, " \n\t "), (4, "One line.\nAnother line."), (4, "One line.\nAnother line."),
                      (None, "No id here"), (None, None), (7, long), (8, "é" * 50 + "\n\n?!")])


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")
