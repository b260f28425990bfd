"""Plan shape: the core chain stays in the JVM, winners avoid windows, and results do not
depend on how the input is partitioned."""

from reviewprep.operators.keys import key_rejects, review_winners
from reviewprep.plans import queries as q
from tests.compare import spark_rows


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_encoding_runs_without_python(spark, small_dir):
    plan = executed_plan(q.encoded_rows(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_winners_and_rejects_use_no_window(spark, small_dir):
    encoded = q.encoded_rows(spark, small_dir)
    for df in (review_winners(encoded), key_rejects(encoded)):
        assert "Window" not in executed_plan(df)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(q.load_review_product_metadata(spark, small_dir))
        b = spark_rows(q.key_rejects(spark, small_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert spark_rows(q.load_review_product_metadata(spark, small_dir)) == a
        assert spark_rows(q.key_rejects(spark, small_dir)) == b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
