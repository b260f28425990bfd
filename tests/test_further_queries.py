"""Queries beyond the loads, against plain versions over the same rows."""

import json
import math
import tempfile
from itertools import combinations

import numpy as np
import onnxruntime
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewprep.operators.embed import StoredModelEncoder
from reviewprep.operators.predict import predict_ratings
from reviewprep.operators.similar import sample_vectors, similar_texts
from reviewprep.plans import queries as q
from reviewprep.sources.tables import read_table


def fresh(name):
    return tempfile.mkdtemp(prefix=f"reviewprep-{name}-")


def test_predicted_ratings(spark, data_root):
    features = q.load_review_product_metadata(spark, f"{data_root}/sf0.01").persist()
    got = {(r.user_id, r.asin): r for r in predict_ratings(features).collect()}
    later = features.where("year >= 2021")
    assert len(got) == later.count() and all(1 <= r.prediction <= 5 for r in got.values())
    mean = features.where("year < 2021").agg(F.avg("rating")).first()[0]
    rated = [r for r in got.values() if r.rating is not None]
    assert sum((r.rating - r.prediction) ** 2 for r in rated) <= 1.1 * sum((r.rating - mean) ** 2 for r in rated)
    # Held-out ratings have no influence, and neither nulls nor unseen stores stop a prediction.
    changed = features.withColumn("rating", F.when(F.col("year") >= 2021, 1.0).otherwise(F.col("rating")))
    assert all(math.isclose(r.prediction, got[r.user_id, r.asin].prediction, abs_tol=1e-9) for r in predict_ratings(changed).collect())
    odd = features.limit(3).select(*[F.lit(2022).alias(c) if c == "year" else F.lit("never seen").alias(c) if c in ("store", "asin") else
                                     F.lit(None).cast(t).alias(c) for c, t in features.dtypes])
    assert all(1 <= r.prediction <= 5 for r in predict_ratings(features.where("year < 2021").union(odd)).collect())
    assert {r.prediction for r in predict_ratings(odd).collect()} == {3.0}


def test_embeddings_and_similar_products(spark, data_root):
    folder = f"{data_root}/sf0.01"
    embedded = q.embed_text_onnx(spark, folder).persist()
    rows = embedded.collect()
    files = {r.file_name: bytes(r.content) for r in read_table(spark, folder, "sentence_model").collect()}
    tokenizer, model = Tokenizer.from_str(files["tokenizer.json"].decode()), onnxruntime.InferenceSession(files["model.onnx"])
    for row in rows[:40]:  # one by one, without padding
        e = tokenizer.encode(row.product_information)
        out = model.run(None, {"input_ids": [e.ids], "attention_mask": [e.attention_mask], "token_type_ids": [e.type_ids]})[0][0].mean(0)
        assert np.allclose(row.embedding, out / np.linalg.norm(out), atol=1e-5)
    texts, vectors = [r.product_information for r in rows], np.array([r.embedding for r in rows], np.float64)
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -9)
    best, at = -np.sort(-exact, axis=1), {t: i for i, t in enumerate(texts)}
    found = similar_texts(embedded, "product_information", "embedding").collect()
    assert len(found) == 10 * len(texts) == len({(r.product_information, r.similar_text) for r in found})
    near = 0
    for r in found:
        i, j = at[r.product_information], at[r.similar_text]
        assert i != j and abs(r.similarity - exact[i, j]) < 1e-3
        near += r.similarity >= best[i, r.similarity_rank - 1] - 0.001
    assert near >= 0.9 * len(found)
    few = similar_texts(embedded.limit(4), "product_information", "embedding").collect()
    assert len(few) == 12 and similar_texts(embedded.limit(0), "product_information", "embedding").isEmpty()


def test_only_sampled_vectors_reach_the_driver(spark):
    rows = spark.range(4000).select(F.col("id").cast("string").alias("text"), F.array(F.col("id").cast("float"), F.lit(1.0).cast("float")).alias("vector"))
    everything, some = sample_vectors(rows, 4000), sample_vectors(rows, 4000, most=400)
    assert everything.shape == (4000, 2) and 300 < len(some) < 500
    assert {v[0] for v in some} < {v[0] for v in everything}


def test_sentence_model_gets_few_texts_at_once(spark, data_root, monkeypatch):
    sizes, real = [], onnxruntime.InferenceSession

    class Counted(real):
        def run(self, names, feeds):
            sizes.append(len(feeds["input_ids"]))
            return super().run(names, feeds)

    monkeypatch.setattr(onnxruntime, "InferenceSession", Counted)
    encode = StoredModelEncoder(read_table(spark, f"{data_root}/sf0.001", "sentence_model"))()
    texts = [f"word {i} " * (i + 1) for i in range(60)]
    vectors = encode(texts)
    assert sizes == [25, 25, 10]
    assert np.allclose(vectors[59], encode(texts[59:])[0], atol=1e-5)
