"""The serving tables: reloaded parts, rejects that add up, parts that come out empty."""

import tempfile

from pyspark.sql import functions as F

from reviewprep.plans import jobs
from reviewprep.plans import queries as q
from reviewprep.sinks.files import write_parquet_parts
from reviewprep.sinks.serving import load_keyed, read_keyed
from reviewprep.sources.tables import read_items_table, read_table, review_part_rows
from tests.compare import spark_rows


def fresh(name):
    return tempfile.mkdtemp(prefix=f"reviewprep-{name}-")


def offered_rows(encoded):
    """Rows offered to each serving table, by part."""
    products = encoded.select("part_no", "asin", "product_information").distinct()
    return {
        table: {r.part_no: r["count"] for r in df.groupBy("part_no").count().collect()}
        for table, df in (("review_product_metadata", encoded), ("review_embeddings", encoded), ("product_embeddings", products))
    }


def check_balance(spark, encoded, root):
    """Served plus rejected rows are the rows offered."""
    rejects = {r.serving_table: r.n for r in jobs.read_serving_rejects(spark, root).groupBy("serving_table").agg(F.sum("rejected_rows").alias("n")).collect()}
    for table, parts in offered_rows(encoded).items():
        assert jobs.read_serving_table(spark, root, table).count() + rejects[table] == sum(parts.values())


def test_reloaded_part_equals_a_fresh_load(spark, data_root):
    folder = f"{data_root}/odd"
    items = read_items_table(spark, folder)
    reviews = review_part_rows(read_table(spark, folder, "reviews")).persist()
    root, again = fresh("serving"), fresh("serving")
    first = reviews.agg(F.min("part_no")).first()[0]
    jobs.load_serving_tables(spark, q.encoded_rows(spark, folder), f"{root}/serving")
    kept = reviews.where((F.col("part_no") != first) | F.col("verified_purchase"))
    corrected = jobs.transform_rows(jobs.join_reviews_items(kept, items)).persist()
    jobs.load_serving_tables(spark, corrected, again)
    for _ in range(2):
        missing = jobs.reload_part(spark, kept, items, first, root).collect()
        assert [r.part_no for r in missing] == [first]
        for table in jobs.SERVING_TABLES:
            assert spark_rows(jobs.read_serving_table(spark, f"{root}/serving", table)) == spark_rows(jobs.read_serving_table(spark, again, table))
        assert spark_rows(jobs.read_serving_rejects(spark, f"{root}/serving")) == spark_rows(jobs.read_serving_rejects(spark, again))
    check_balance(spark, corrected, again)


def test_a_lost_key_is_served_from_the_next_part(spark, small_dir):
    encoded = q.encoded_rows(spark, small_dir).limit(1).drop("part_no").crossJoin(
        spark.createDataFrame([(1, "U1"), (2, "U1"), (2, None), (2, "U2"), (2, "U2")], "part_no int, user_id string").withColumnRenamed("user_id", "u")
    ).withColumn("user_id", F.col("u")).drop("u").persist()
    root = fresh("serving")
    jobs.load_serving_tables(spark, encoded, root)
    rejects = lambda: {(r.part_no, r.user_id, r.reason): r.rejected_rows for r in jobs.read_serving_rejects(spark, root, ("review_product_metadata",)).collect()}
    assert rejects() == {(2, "U1", "duplicate key"): 1, (2, None, "null key"): 1, (2, "U2", "duplicate key"): 1}
    jobs.load_serving_tables(spark, encoded.where("part_no = 1 AND user_id = 'U9'"), root, parts=[1])
    served = jobs.read_serving_table(spark, root, "review_product_metadata")
    assert sorted(r.user_id for r in served.collect()) == ["U1", "U2"]
    assert rejects() == {(2, None, "null key"): 1, (2, "U2", "duplicate key"): 1}


def test_parts_without_rows_are_left_empty(spark, small_dir):
    merged = q.merged_rows(spark, small_dir).persist()
    root = fresh("cleaned")
    jobs.transform_all_parts(spark, merged, root)
    last = merged.agg(F.max("part_no")).first()[0]
    # The part still has merged rows, but none is complete.
    emptied = merged.withColumn("timestamp", F.when(F.col("part_no") != last, F.col("timestamp")))
    jobs.transform_all_parts(spark, emptied, root)
    for dataset in jobs.DATASETS:
        parts = {r.part_no for r in spark.read.parquet(f"{root}/{dataset}").select("part_no").distinct().collect()}
        assert parts and last not in parts
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "part_no int, v string")
    write_parquet_parts(rows, f"{root}/x")
    assert write_parquet_parts(rows.where("part_no = 1"), f"{root}/x", [2]) == [1, 2]
    assert spark.read.parquet(f"{root}/x").count() == 1


def test_merge_counts_parts_without_products(spark, small_dir):
    reviews = read_table(spark, small_dir, "reviews")
    out = fresh("merged")
    jobs.merge_job(spark, reviews, read_items_table(spark, small_dir), out)
    counts = jobs.merge_job(spark, reviews, read_items_table(spark, small_dir).limit(0), out)
    assert {r.merged_rows for r in counts.collect()} == {0}


def test_a_table_is_read_without_moving_its_rows(spark):
    path = f"{fresh('serving')}/table"
    rows = spark.createDataFrame([(1, "A", "first"), (2, "A", "second"), (2, "B", "only")], "part_no int, asin string, t string")
    load_keyed(spark, rows, path, ["asin"], ["part_no", "t"], reset=True)
    served = read_keyed(spark, path, ["asin"], ["asin", "t"])
    assert sorted(map(tuple, served.collect())) == [("A", "first"), ("B", "only")]
    assert "hashpartitioning" not in served._jdf.queryExecution().executedPlan().toString()


def test_loads_part_by_part_read_their_own_part(spark, small_dir, monkeypatch):
    plans, load = [], jobs.load_serving_tables

    def watched(spark, encoded, *rest, **named):
        plans.append(encoded._jdf.queryExecution().executedPlan().toString())
        load(spark, encoded, *rest, **named)

    monkeypatch.setattr(jobs, "load_serving_tables", watched)
    q.reset_or_append(spark, small_dir)
    assert plans and all("PartitionFilters: [isnotnull(part_no" in plan for plan in plans)


def test_parts_are_dealt_evenly_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 1000)
    sizes = {1: 9000, 2: 3000, 4: 10}
    rows = [(part, f"A{i}", f"U{i % 7}") for part, n in sizes.items() for i in range(n)]
    dealt = jobs.spread_parts(spark.createDataFrame(rows, "part_no int, asin string, user_id string"), sizes)
    tasks = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.countDistinct("part_no").alias("parts")).collect()
    assert sum(t.n for t in tasks) == 12010
    assert len(tasks) in (12, 13) and max(t.n for t in tasks) < 1200
    assert sum(t.parts for t in tasks) <= 13
