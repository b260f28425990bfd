"""Queries without reference SQL, checked over whole tables against brute-force statements of
their rules (Python's own JSON parser, sorted enumeration, hashlib)."""

import gzip
import hashlib
import json
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from reviewprep.plans import queries as q
from reviewprep.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not present")
    return path


def lines_of(folder):
    return pq.read_table(f"{folder}/review_lines.parquet").to_pylist()


def python_valid(line):
    try:
        json.loads(line)
        return True
    except ValueError:
        return False


def python_fields(line):
    v = json.loads(line)
    if not isinstance(v, dict):
        return None

    def num(x):
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    def whole(x):
        if isinstance(x, bool):
            return None
        if isinstance(x, float) and math.isfinite(x) and x.is_integer():
            return int(x)
        return x if isinstance(x, int) and -(2**63) <= x < 2**63 else None

    def text(x):
        return x if isinstance(x, str) else None

    flag = v.get("verified_purchase")
    return (num(v.get("rating")), text(v.get("title")), text(v.get("text")), text(v.get("asin")),
            text(v.get("parent_asin")), text(v.get("user_id")), whole(v.get("timestamp")),
            flag if isinstance(flag, bool) else None, whole(v.get("helpful_vote")))


def test_vector_literal_reads_back_as_the_placeholder(spark, folder):
    for r in q.vector_literal(spark, folder).collect():
        parsed = np.array([np.float32(x) for x in r.literal[1:-1].split(",")], dtype=np.float32)
        expected = np.array(
            [int(hashlib.md5(f"{r.parent_asin}:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in range(384)],
            dtype=np.float32)
        assert np.array_equal(parsed, expected)


def test_one_hot_fitted_indicators(spark, folder):
    df = q.one_hot_fitted(spark, folder)
    indicators = [c for c in df.columns if c.startswith("main_category_")]
    seen = df.groupBy("part_no").agg(F.collect_set("main_category").alias("seen")).collect()
    seen = {r.part_no: set(r.seen) for r in seen}
    for r in df.collect():
        for c in indicators:
            value = c[len("main_category_"):].replace("_", " ")
            if value in seen[r.part_no]:
                assert r[c] == (1.0 if r.main_category == value else 0.0)
            else:
                assert r[c] is None
