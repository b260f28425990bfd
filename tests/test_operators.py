"""Operators on small hand-built rows, checked against brute-force statements of the rules."""

import random
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql import functions as F
from reviewprep.operators.embed import embed_in_batches
from reviewprep.operators.encode import (
    conform_features,
    encode_features,
    fit_scaler,
    one_hot,
    standardize,
)
from reviewprep.operators.keys import check_constraints, key_rejects, pick_winners, review_winners
from reviewprep.operators.merge import count_per_part, join_reviews_items
from reviewprep.operators.split import count_null_cells
from reviewprep.schemas import ENCODED_COLUMNS, INDICATOR_COLUMNS, SERVING_FEATURE_COLUMNS

# The encoders below are defined here; ship them to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REVIEW_DDL = ("part_no int, parent_asin string, asin string, helpful_vote long, rating double, text string, "
              "timestamp long, user_id string, verified_purchase boolean")
ITEM_DDL = ("parent_asin string, main_category string, title string, average_rating double, rating_number long, "
            "features array<string>, description array<string>, price string, store string, "
            "categories array<string>, bought_together string")


def review(part, parent, asin="A1", user="U1", ts=1, text="t"):
    return (part, parent, asin, 0, 5.0, text, ts, user, True)


def item(parent, price="1.0", title="T", cat="Grocery"):
    return (parent, cat, title, 4.0, 10, [], ["d"], price, "S", [], None)


def test_join_drops_unmatched_and_multiplies_matches(spark):
    reviews = spark.createDataFrame(
        [review(1, "P1"), review(1, "P2"), review(1, None), review(2, "P1")], REVIEW_DDL)
    items = spark.createDataFrame([item("P1"), item("P1", price="2.0"), item("P3")], ITEM_DDL)
    merged = join_reviews_items(reviews, items)
    assert Counter((r.part_no, r.parent_asin) for r in merged.collect()) == {(1, "P1"): 2, (2, "P1"): 2}
    parts = spark.createDataFrame([(1,), (2,), (3,)], "part_no int")
    counts = {r.part_no: r.merged_rows for r in count_per_part(parts, merged).collect()}
    assert counts == {1: 2, 2: 2, 3: 0}


def scored(spark, prices, ratings=None):
    ratings = ratings or [1] * len(prices)
    df = spark.createDataFrame(
        [(1, p, r) for p, r in zip(prices, ratings)], "part_no int, price string, rating_number long")
    return [r.std_price for r in standardize(df, fit_scaler(df)).orderBy(F.col("price").asc_nulls_last()).collect()]


def test_z_scores(spark):
    got = scored(spark, ["1", "2", "3", None])
    assert got[:3] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6) and got[3] is None
    assert scored(spark, ["0.1", "0.1", "0.1"]) == [0.0, 0.0, 0.0]
    assert scored(spark, ["7"]) == [0.0]


def test_z_scores_have_mean_zero_and_unit_variance_per_part(spark):
    rng = random.Random(7)
    rows = [(p, f"{rng.uniform(1, 100):.2f}", rng.randint(0, 500)) for p in (1, 2) for _ in range(200)]
    df = spark.createDataFrame(rows, "part_no int, price string, rating_number long")
    out = standardize(df, fit_scaler(df)).collect()
    for p in (1, 2):
        z = np.array([r.std_price for r in out if r.part_no == p])
        assert abs(z.mean()) < 1e-9 and abs(z.var() - 1) < 1e-9


def test_one_hot_unknown_gives_zeros_and_sums_at_most_one(spark):
    df = spark.createDataFrame([("baby",), ("grocery",), ("arts crafts sewing",), ("unspecified",)], "c string")
    rows = df.select("c", *one_hot("c")).collect()
    sums = {r.c: sum(r[name] for name in INDICATOR_COLUMNS) for r in rows}
    assert sums == {"baby": 0.0, "grocery": 1.0, "arts crafts sewing": 1.0, "unspecified": 1.0}


def encoded_row(part, user, asin, rating=5.0, text="t", year=2020, **kw):
    base = {c: None for c in ENCODED_COLUMNS}
    base.update(part_no=part, user_id=user, asin=asin, rating=rating, text=text, year=year, month=1,
                helpful_vote=0, verified_purchase=1, product_information="p", parent_asin="P")
    for c in INDICATOR_COLUMNS:
        base[c] = 0.0
    base.update(kw)
    return Row(**{c: base[c] for c in ENCODED_COLUMNS})


def encoded_df(spark, rows):
    ddl = ", ".join(
        f"{c} {'int' if c in ('part_no', 'year', 'month', 'verified_purchase') else 'long' if c == 'helpful_vote' else 'double' if c in ('average_rating', 'rating', 'std_price', 'std_rating_number') or c in INDICATOR_COLUMNS else 'string'}"
        for c in ENCODED_COLUMNS)
    return spark.createDataFrame(rows, ddl)


def test_winner_rules_and_rejects_law(spark):
    rows = [
        encoded_row(2, "U1", "A1", rating=1.0),
        encoded_row(1, "U1", "A1", rating=5.0),          # earliest part wins over a lower rating
        encoded_row(1, "U2", "A1", rating=None),        # nulls sort first
        encoded_row(1, "U2", "A1", rating=2.0),
        encoded_row(1, "U3", "A1", text="b"),
        encoded_row(1, "U3", "A1", text="a"),
        encoded_row(1, "U3", "A1", text="a"),           # an exact repeat of the winner is a reject
        encoded_row(1, None, "A1"),
    ]
    df = encoded_df(spark, rows)
    winners = {(r.user_id, r.asin): r for r in review_winners(df).collect()}
    assert winners[("U1", "A1")].part_no == 1
    assert winners[("U2", "A1")].rating is None
    assert winners[("U3", "A1")].text == "a"
    rejects = key_rejects(df).collect()
    assert Counter(r.reason for r in rejects) == {"duplicate key": 4, "null key": 1}
    both = Counter(tuple(r[c] for c in ENCODED_COLUMNS) for r in list(winners.values()) + rejects)
    assert both == Counter(tuple(r[c] for c in ENCODED_COLUMNS) for r in df.collect())


def test_rejects_of_a_hot_key_never_meet_in_one_task(spark):
    rows = [encoded_row(1, "U1", "A1", text=str(i % 7)) for i in range(30)] + [encoded_row(2, "U2", "A1")]
    rejects = key_rejects(encoded_df(spark, rows))
    assert Counter(r.text for r in rejects.collect()) == Counter(str(i % 7) for i in range(30)) - Counter("0")
    # A join on the key would bring all rows of a key together.
    assert "Join" not in rejects._jdf.queryExecution().executedPlan().toString()


def test_hot_key_winner_runs_without_collecting_the_group(spark):
    rows = spark.range(0, 20000).select(
        F.lit("hot").alias("k"), (F.col("id") % 97).cast("int").alias("part_no"), F.col("id").alias("v"))
    plan = pick_winners(rows, ["k"], ["part_no", "v"])
    assert plan.collect()[0].asDict() == {"part_no": 0, "v": 0, "k": "hot"}
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in text and "Window" not in text


def test_check_constraints_reasons(spark):
    vec = [0.0] * 384
    rows = [("U1", "A" * 16, vec), (None, "A1", vec), ("U1", "A1", vec[:383]), ("U" * 31, "A1", vec),
            ("U1", "A1", vec), ("U1", "A1", None)]
    df = spark.createDataFrame(rows, "u string, a string, v array<float>")
    got = [r.reason for r in check_constraints(df, "u", "a", "v").collect()]
    assert got == ["asin too long", "null key", "bad vector size", "reviewerid too long", None, "bad vector size"]


class CountingEncoder:
    """Encoder whose vectors record the size of the call that made them and the encoder id."""

    def __call__(self):
        ident = float(random.SystemRandom().randint(1, 10**6))

        def encode(texts):
            assert len(texts) > 0
            return [[float(len(texts)), ident] + [0.0] * 382 for _ in texts]

        return encode


def test_embed_in_batches_calls_at_most_200_and_once_per_task(spark):
    df = spark.createDataFrame([(f"t{i}",) for i in range(450)], "text string").coalesce(1)
    out = embed_in_batches(df, "text", "v", CountingEncoder()).collect()
    assert len(out) == 450
    sizes = Counter(int(r.v[0]) for r in out)
    assert sizes == {200: 400, 50: 50}
    assert len({r.v[1] for r in out}) == 1


def test_embed_in_batches_fails_on_wrong_dimension(spark):
    class Short:
        def __call__(self):
            return lambda texts: [[0.0] * 10 for _ in texts]

    df = spark.createDataFrame([("a",)], "text string")
    with pytest.raises(Exception, match="shape"):
        embed_in_batches(df, "text", "v", Short()).collect()


def test_count_null_cells_counts_nan(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (1, "x", 1.0), (2, None, None)], "part_no int, a string, b double")
    assert {r.part_no: r.null_cells for r in count_null_cells(df).collect()} == {1: 2, 2: 2}


def test_conform_features_fills_missing_and_drops_unknown(spark):
    plain = [c for c in SERVING_FEATURE_COLUMNS if c not in INDICATOR_COLUMNS]
    ddl = ", ".join(f"{c} string" for c in plain) + ", main_category_grocery double, main_category_baby double"
    df = spark.createDataFrame([tuple([None] * len(plain) + [1.0, 0.0])], ddl)
    row = conform_features(df).collect()[0]
    assert list(row.asDict()) == SERVING_FEATURE_COLUMNS
    assert row.main_category_grocery == 1.0 and row.main_category_unspecified == 0.0


def test_encode_features_columns(spark):
    df = spark.createDataFrame(
        [(1, "P", "A", 1, 5.0, "text", "U", True, "grocery", 4.0, 5, "1.5", "s", 2020, 1, "p")],
        "part_no int, parent_asin string, asin string, helpful_vote long, rating double, text string, "
        "user_id string, verified_purchase boolean, main_category string, average_rating double, "
        "rating_number long, price string, store string, year int, month int, product_information string")
    out = encode_features(df)
    assert out.columns == ENCODED_COLUMNS
    row = out.collect()[0]
    assert row.std_price == 0.0 and row.main_category_grocery == 1.0 and row.verified_purchase == 1
