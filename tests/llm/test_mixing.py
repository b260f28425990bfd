from collections import defaultdict

from pyspark.sql import functions as F

from reviewprep.llm import queries
from reviewprep.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, text string, size int, target string, lot int"


def fill(sizes, weights, budget, most):
    """Targets by taking the excess of full sources away round by round."""
    full = {}
    while True:
        open_ = {s: w for s, w in weights.items() if s not in full and w > 0}
        left = budget - sum(full.values())
        targets = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s, t in targets.items() if t >= most * sizes[s]]
        if not over:
            return {s: full.get(s, targets.get(s, 0.0)) for s in sizes}
        full |= {s: most * sizes[s] for s in over}


def mix(spark, rows, weights, **how):
    docs = spark.createDataFrame([(i, source, text, 7, "x", 1) for i, source, text in rows], SCHEMA)
    return mix_sources(docs, spark.createDataFrame(weights, "source string, weight double"), **how).collect()


def test_targets_and_whole_documents(spark):
    rows = [(i, [None, "a", "b", "c", "c", "c", "c"][i % 7], "word " * (i * 37 % 90)) for i in range(900)]
    sizes, longest = defaultdict(int), defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len(text.split())
        longest[source] = max(longest[source], len(text.split()))
    weights = {None: 3.0, "a": 9.0, "b": 1.0, "c": 2.0}
    got = mix(spark, rows, list(weights.items()), share=1.5, most=2.0, seed=5)
    expected = fill(sizes, weights, 1.5 * sum(sizes.values()), 2.0)
    taken = defaultdict(int)
    for row in got:
        assert row.source_size == sizes[row.source] and abs(row.target - expected[row.source]) < 1e-6
        assert 0 <= row.repeats <= 2
        taken[row.source] += row.size * row.repeats
    assert len(got) == len(rows)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= longest[source] / 2
    assert sorted(got, key=str) == sorted(mix(spark, rows, list(weights.items()), share=1.5, most=2.0, seed=5), key=str)
    assert sorted(got, key=str) != sorted(mix(spark, rows, list(weights.items()), share=1.5, most=2.0, seed=6), key=str)


def test_odd_rows(spark):
    rows = [(1, "a", None), (2, "a", ""), (None, "a", "one two"), (None, "a", "one two"), (3, None, "x " * 30_000), (4, "unweighted", "x y")]
    got = {(r.doc_id, r.size): r for r in mix(spark, rows, [("a", 1.0), (None, 1.0)], share=9.0, most=3.0)}
    assert {key: row.repeats for key, row in got.items()} == {(1, 0): 3, (2, 0): 3, (None, 2): 3, (3, 30_000): 3, (4, 2): 0}
    assert mix(spark, [], [("a", 1.0)]) == [] and mix(spark, rows[:1], [("a", 1.0)])[0].repeats == 0


def test_mix_of_the_corpus(spark, small_dir):
    got = queries.mixed_sources(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert got.select("doc_id", "size").exceptAll(docs.select("doc_id", F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long"))).isEmpty()
    rows = got.collect()
    sources = {r.source_size: r.target for r in rows}
    assert all(r.taken <= 2 * r.size for r in rows) and all(t <= 2 * s for s, t in sources.items())
    by_source = docs.select("doc_id", "source").join(got, "doc_id").groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("size").alias("longest"), F.first("source_size").alias("size"))
    assert all(abs(r.taken - r.target) <= r.longest / 2 for r in by_source.collect())
    total = by_source.agg(F.sum("target"), F.sum("size")).first()
    assert abs(total[0] - 1.5 * total[1]) < 1e-3 or total[0] == 2 * total[1]
