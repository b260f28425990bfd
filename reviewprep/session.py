"""Session settings and the shared working folder.

Jobs that write intermediate or output tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster). A local session without
that setting gets a fresh temporary folder, which is only reasonable for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections import deque
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.util import InheritableThread

# A popular product may have a tenth of all reviews. A task sorts what it joins, so such a product's
# reviews are dealt over several tasks from a size that is well below Spark's own 256 MB.
SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# Settings the jobs rely on: UTC calendar fields, adaptive execution (runtime broadcast
# decisions from measured sizes, skew-join splitting, partition coalescing) and dynamic
# partition overwrite so a rewrite of one part leaves other parts alone.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    **SKEW_CONF,
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers (pandas UDFs, ``mapInPandas``), as
    ``--py-files`` would: zip it once per SparkContext and add the zip with ``addPyFile``."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="reviewprep-code-"), "reviewprep.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def build_session(master: str | None = None, app_name: str = "reviewprep", **conf: str) -> SparkSession:
    """A SparkSession with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local session
    may fall back to a new temporary folder; a cluster session without the setting is an
    error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewprep-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def task_count(spark: SparkSession) -> int:
    """How many tasks heavy work is dealt over: enough to use the whole cluster."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def set_job_conf(spark: SparkSession) -> None:
    """Apply the settings a job needs on an existing session (time zone, overwrite mode), and those
    of ``SKEW_CONF`` that the session leaves open."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for key, value in SKEW_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_together(spark: SparkSession, *jobs: Callable[[], object], at_once: int = 3) -> None:
    """Run independent Spark jobs side by side, ``at_once`` at a time and in the given order, so that
    small ones do not wait for each other. All of them end before this returns; the first error is
    raised then."""
    errors: list[BaseException] = []
    waiting = deque(jobs)

    def run() -> None:
        while waiting:
            try:
                job = waiting.popleft()
            except IndexError:  # another thread took the last one
                return
            try:
                job()
            except BaseException as error:
                errors.append(error)

    # These threads give back their connection to the JVM when they end.
    threads = [InheritableThread(target=run, session=spark) for _ in range(min(at_once, len(jobs)))]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    if errors:
        raise errors[0]
