"""Round trips through the file sources and sinks, in fresh temporary folders."""

import glob
import gzip
import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reviewprep.plans import jobs
from reviewprep.schemas import MERGED_COLUMNS
from reviewprep.sinks.files import read_merged_json, write_merged_json, write_one_part, write_parquet_parts
from reviewprep.sinks.jdbc import vectors_as_text
from reviewprep.sinks.serving import load_keyed, read_keyed, shadowed_rows
from reviewprep.sources.tables import read_table


def fresh() -> str:
    return tempfile.mkdtemp(prefix="reviewprep-test-")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_merged_json_round_trip_and_single_part_rewrite(spark, small_dir):
    from reviewprep.plans.queries import merged_rows

    merged = merged_rows(spark, small_dir)
    out = fresh()
    write_merged_json(merged, out)
    back = read_merged_json(spark, out)
    assert back.columns == MERGED_COLUMNS
    assert back.exceptAll(merged).count() == 0 and merged.exceptAll(back).count() == 0
    first = merged.agg(F.min("part_no")).first()[0]
    # Rewriting one part with an empty frame empties that part only.
    write_one_part(merged.limit(0), out, first, "json", compression="gzip")
    after = read_merged_json(spark, out)
    assert after.where(F.col("part_no") == first).count() == 0
    assert after.count() == merged.where(F.col("part_no") != first).count()


def write_part(folder, name, records, mtime):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")
    os.utime(path, (mtime, mtime))


def test_keyed_store_late_parts_replays_and_reset(spark):
    path = os.path.join(fresh(), "table")
    key, rank = ["k"], ["part_no", "v"]

    def batch(rows):
        return spark.createDataFrame(rows, "part_no int, k string, v string")

    load_keyed(spark, batch([(2, "a", "two"), (2, "b", "two"), (2, "b", "one")]), path, key, rank)
    load_keyed(spark, batch([(1, "a", "one")]), path, key, rank)  # arrives late, wins "a"
    served = rows_of(read_keyed(spark, path, key, ["k", "v"]))
    assert served == [("a", "one"), ("b", "one")]
    assert [(r.k, r.part_no) for r in shadowed_rows(spark, path, key).collect()] == [("a", 2)]
    load_keyed(spark, batch([(1, "a", "one")]), path, key, rank)  # replay changes nothing
    assert rows_of(read_keyed(spark, path, key, ["k", "v"])) == served
    load_keyed(spark, batch([(3, "c", "three")]), path, key, rank, reset=True)
    assert rows_of(read_keyed(spark, path, key, ["k", "v"])) == [("c", "three")]


def test_transform_part_rewrites_only_that_part(spark, small_dir):
    from reviewprep.plans.queries import merged_rows

    merged = merged_rows(spark, small_dir)
    root = fresh()
    all_rows = jobs.transform_all_parts(spark, merged, root)
    before = all_rows.groupBy("part_no").count().collect()
    first = min(r.part_no for r in before)
    part_rows = jobs.transform_part(spark, merged, first, root).count()
    after = {r.part_no: r["count"] for r in spark.read.parquet(f"{root}/full").groupBy("part_no").count().collect()}
    assert after == {r.part_no: r["count"] for r in before}
    assert after[first] == part_rows
    # The feature dataset of the part equals the distinct encoded rows of that part.
    features = jobs.read_cleaned(spark, root, first, "features")
    assert features.count() == features.distinct().count()


def test_vectors_as_text_for_jdbc(spark):
    df = spark.createDataFrame([("a", [0.5, 0.25])], "k string, v array<float>")
    assert vectors_as_text(df).collect()[0].v == "[0.5,0.25]"


def test_a_large_part_is_written_by_several_tasks(spark):
    root = tempfile.mkdtemp(prefix="large-part-")
    rows = spark.range(0, 40000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(3).alias("part_no"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "400KB")
    try:
        assert write_parquet_parts(rows, f"{root}/rows") == [3]
    finally:
        spark.conf.unset(size)
    assert 1 < len(glob.glob(f"{root}/rows/part_no=3/*.parquet")) <= 8
    assert spark.read.parquet(f"{root}/rows").distinct().count() == 40000


def test_vectors_are_stored_without_a_dictionary(spark):
    root = tempfile.mkdtemp(prefix="vectors-")
    rows = spark.range(50).select(F.lit(1).alias("part_no"), F.col("id").cast("string").alias("asin"), F.array(F.rand(1).cast("float")).alias("vector"))
    for reset in (True, False):
        load_keyed(spark, rows, f"{root}/{reset}", ["asin"], ["part_no", "vector"], reset)
        stored = pq.ParquetFile(glob.glob(f"{root}/{reset}/part_no=1/*.parquet")[0]).metadata.row_group(0)
        columns = {stored.column(i).path_in_schema: stored.column(i) for i in range(stored.num_columns)}
        assert [c.has_dictionary_page for name, c in columns.items() if name.startswith("vector")] == [False]
        assert spark.read.parquet(f"{root}/{reset}").count() == 50
