"""Column functions on hand-written rows, including odd ones, and property checks."""

import datetime as dt
import hashlib
import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewprep.functions import (
    encode_flag,
    epoch_ms_to_timestamp,
    first_description,
    normalize_category,
    normalize_text,
    parse_price,
    placeholder_vector,
    utc_month,
    utc_year,
    vector_literal,
)
from reviewprep.operators.embed import PlaceholderEncoder


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def walked_words(text: str) -> str:
    """The cleaning rule by walking over characters: ASCII letters make words, white space ends
    them, and anything else is as if it were not there."""
    words = [""]
    for character in text.lower():
        if "a" <= character <= "z":
            words[-1] += character
        elif character.isspace():
            words.append("")
    return " ".join(word for word in words if word)


def test_normalize_text_cases(spark):
    cases = {
        "Arts, Crafts & Sewing": "arts crafts sewing",
        "Don't BUY 2-pack!!": "dont buy pack",
        "Café crème": "caf crme",
        "great<br />taste": "greatbr taste",
        "12345": "",
        "x\u001fy": "x y",
        "İK": "ik",
        "  tabs\tand nbsp　cjk 漢字 😀 ": "tabs and nbsp cjk",
        "": "",
    }
    got = one_col(spark, list(cases) + [None], "string", normalize_text)
    assert got == list(cases.values()) + [None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=40), min_size=1, max_size=20))
def test_normalize_text_matches_python_and_is_idempotent(spark, texts):
    got = one_col(spark, texts, "string", normalize_text)
    assert got == [walked_words(t) for t in texts]
    again = one_col(spark, got, "string", normalize_text)
    assert again == got


def test_normalize_category(spark):
    got = one_col(spark, [" Grocery ", "GROCERY", "Arts, Crafts & Sewing", "　Baby\t"], "string", normalize_category)
    assert got == ["grocery", "grocery", "arts, crafts & sewing", "baby"]


def test_parse_price(spark):
    cases = {
        "9.5": 9.5, " 7.50 ": 7.5, "11": 11.0, "+3": 3.0, "-2.25": -2.25, ".5": 0.5,
        "from 9.99": None, "$12.99": None, "9.99 - 19.98": None, "1,299.00": None,
        "NaN": None, "Infinity": None, "1e3": None, "—": None, "": None, "12.": None,
    }
    assert one_col(spark, list(cases) + [None], "string", parse_price) == list(cases.values()) + [None]


def test_epoch_and_calendar_fields_are_utc(spark):
    values = [1609459199999, -500, -1500, 1600000000, 0]
    df = spark.createDataFrame([(v,) for v in values], "ts long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(utc_year("ts"), utc_month("ts"), F.unix_seconds(epoch_ms_to_timestamp("ts"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in rows] == [
        (2020, 12, 1609459199),
        (1970, 1, 0),
        (1969, 12, -1),
        (1970, 1, 1600000),
        (1970, 1, 0),
    ]


def test_first_description(spark):
    df = spark.createDataFrame([(None,), ([],), ([None],), (["a", "b"],), (["", "b"],)], "d array<string>")
    got = [r[0] for r in df.select(first_description("d")).collect()]
    assert got == ["No description", "No description", "No description", "a", ""]


def test_encode_flag(spark):
    assert one_col(spark, [True, False, None], "boolean", encode_flag) == [1, 0, 0]
    assert one_col(spark, ["true", "TRUE", "false", None, "1"], "string", encode_flag) == [1, 1, 0, 0, 0]


def test_placeholder_vector_matches_definition_and_python_encoder(spark):
    texts = ["", "great taste", "café 漢字 \U0001f600"]
    got = one_col(spark, texts + [None], "string", placeholder_vector)
    assert got[-1] is None
    encoded = PlaceholderEncoder()()(texts)
    for text, vec, py in zip(texts, got, encoded):
        assert len(vec) == 384
        expected = [
            np.float32(int(hashlib.md5(f"{text}:{i}".encode()).hexdigest()[:8], 16) / 2**32) for i in range(384)
        ]
        assert np.array_equal(np.array(vec, dtype=np.float32), np.array(expected, dtype=np.float32))
        assert np.array_equal(np.array(vec, dtype=np.float32), py)


def test_placeholder_vectors_of_many_texts_are_hashed_side_by_side(monkeypatch):
    # Made-up texts of every length around the ends of a hash's blocks.
    texts = ["x" * n for n in range(135)] + ["é" * n for n in (26, 27, 28, 60)]
    expected = [[int(hashlib.md5(f"{t}:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in range(384)] for t in texts]
    monkeypatch.setattr(hashlib, "md5", None)  # no text is hashed by itself
    assert np.array_equal(PlaceholderEncoder()()(texts), np.array(expected, dtype=np.float32))


def test_placeholder_vector_hashes_a_text_once(spark):
    # An md5 expression for each element would go through a long text 384 times.
    df = spark.createDataFrame([("x" * 20_000,)], "t string").select(placeholder_vector("t").alias("v"))
    assert "md5(" not in df._jdf.queryExecution().executedPlan().toString()
    assert len(df.first().v) == 384


def test_placeholder_vector_of_null_is_null(spark):
    df = spark.createDataFrame([("a",), (None,), ("",)], "t string").coalesce(1).select(placeholder_vector("t").alias("v"))
    first, missing, empty = (row.v for row in df.collect())
    assert missing is None
    assert np.array_equal(np.array([first, empty], np.float32), PlaceholderEncoder()()(["a", ""]))
    assert df.limit(0).collect() == []


def test_vector_literal_round_trips(spark):
    df = spark.createDataFrame([("B0ABC",), ("x",)], "t string").select(placeholder_vector("t").alias("v"))
    rows = df.select("v", vector_literal("v").alias("lit")).collect()
    for r in rows:
        assert r.lit.startswith("[") and r.lit.endswith("]") and " " not in r.lit
        parsed = np.array([np.float32(x) for x in r.lit[1:-1].split(",")], dtype=np.float32)
        assert np.array_equal(parsed, np.array(r.v, dtype=np.float32))


# Made-up raw lines for the validity rule, including deliberately broken JSON.
RAW_LINES = [
    '{"k":1}', ' {"k":1} ', "{bad", "", "   ", "[1,2]", "1", "null", "NaN", "-Infinity", '{"a":NaN}',
    '{"a":1,}', "{'a':1}", "﻿{\"a\":1}", '"str"', "true", '{"a":1}{"b":2}', '{"a":1} x',
    '\t{"a":1}\r', '{"a":1,"a":2}', " {\"a\":1}", "01", "nan",
]


def _python_valid(line):
    try:
        json.loads(line)
        return True
    except ValueError:
        return False


def test_session_time_zone_does_not_move_review_time(spark):
    df = spark.createDataFrame([(1609459199999,)], "ts long").select(epoch_ms_to_timestamp("ts").alias("t"))
    value = df.collect()[0].t
    assert value.replace(tzinfo=None) - dt.datetime(2020, 12, 31, 23, 59, 59) == dt.timedelta(0)


pytestmark = pytest.mark.filterwarnings("ignore::DeprecationWarning")
