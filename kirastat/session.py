"""Session helpers: building a session and locating the shared work folder.

Jobs that persist tables, models or streaming checkpoints write them below the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage that every executor and the driver can reach. Only a local-mode session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
METHOD_CONF = "spark.sql.codegen.hugeMethodLimit"
COMPILED_BYTES = 8000


def build_session(app_name: str = "kirastat", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, models and stream checkpoints.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a new private folder is created and recorded in the session
    (and as the RDD checkpoint folder, which iterative learners use). On a
    cluster an unset value is an error: a machine-local folder would not be
    visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running kirastat jobs")
        root = tempfile.mkdtemp(prefix="kirastat-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def dataset_folder(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder under the work root reserved for one input dataset.

    Different input folders get different sub-folders, so jobs over several
    datasets never overwrite each other's tables or models.
    """
    whole = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(whole.encode("utf-8")).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    return os.path.join(work_root(spark), "kirastat", f"{name}-{tag}", *parts)


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Have Spark turn wide projections into several short methods for jobs that start in here.

    As one method they can exceed 8,000 bytes, beyond which the JVM never compiles a method but
    interprets it for every row. Results are the same.
    """
    before = spark.conf.get(METHOD_CONF)
    spark.conf.set(METHOD_CONF, str(min(int(before), COMPILED_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(METHOD_CONF, before)
