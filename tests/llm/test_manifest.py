from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from reviewprep.llm import queries


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tops(nodes, paths):
    """The one node above ``nodes``; adds the siblings on the way to each leaf's path."""
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, over = [], []
        for i in range(0, len(nodes), 16):
            run = nodes[i : i + 16]
            for j in range(len(run)):
                for k in under[i + j]:
                    paths[k].append((run[:j], run[j + 1 :]))
            above.append(digest("".join(run)))
            over.append([k for u in under[i : i + 16] for k in u])
        nodes, under = above, over
    return nodes[0]


def check(docs):
    """Compare the manifest with one made from whole lists. The column now has the texts found."""
    got = {(r.doc_id, r.leaf): r for r in queries.verified_documents(docs, F.col("now")).collect()}
    sources = defaultdict(list)
    for row in docs.collect():
        sources[row.source].append((row.doc_id, leaf(row.doc_id, row.source, row.lang, row.n_chars, row.text), row))
    trees = []
    for source in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        rows = sorted(sources[source], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        paths = [[] for _ in rows]
        trees.append((rows, paths, tops([r[1] for r in rows], paths)))
    upper = [[] for _ in trees]
    root = tops([t[2] for t in trees], upper)
    assert len(got) == sum(len(t[0]) for t in trees)
    for (rows, paths, subroot), top in zip(trees, upper):
        for (doc_id, recorded, row), path in zip(rows, paths):
            sides = path + top
            node = leaf(row.doc_id, row.source, row.lang, row.n_chars, row.now)
            for left, right in sides:
                node = digest("".join([*left, node, *right]))
            expected = (doc_id, recorded, subroot, root, digest("".join("".join(a + b) for a, b in sides)), node, node == root)
            assert tuple(got[doc_id, recorded]) == expected
    return got


def test_manifest_of_several_blocks(spark):
    # One source has more leaves than a block holds; others have one leaf, a run, or a run and one more.
    source = F.when(F.col("id") < 4_500, "large").when(F.col("id") < 4_501, "one").when(F.col("id") < 4_517, "run").when(
        F.col("id") < 4_534, "é").otherwise(None)
    docs = spark.range(4_600).select(
        (F.col("id") * 7919 % 4_600).alias("doc_id"), source.alias("source"), F.lit("en").alias("lang"), F.lit(None).cast("long").alias("n_chars"),
        F.concat(F.lit("Text é "), "id").alias("text"), F.lit(1).alias("tree"), F.lit(2).alias("place"))
    got = check(docs.withColumn("now", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))))
    assert sum(not r.verified for r in got.values()) == 920


def test_odd_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, now string"
    rows = [(1, None, None, None, None, None), (2, None, "en", 1, "", " "), (None, "b", "en", 2, "X" * 300_000, "x"), (3, "b", "en", 2, "-", "-")]
    check(spark.createDataFrame(rows, schema))
    check(spark.createDataFrame(rows[:1], schema))
    assert queries.verified_documents(spark.createDataFrame([], schema), F.col("now")).collect() == []
    twice = queries.verified_documents(spark.createDataFrame([rows[3]] * 20, schema), F.col("now")).collect()
    assert len(twice) == 20 and all(r.verified for r in twice)
