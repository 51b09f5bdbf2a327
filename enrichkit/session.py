"""Session settings and shared scratch space for jobs that write intermediate output.

Streaming jobs need a checkpoint folder and a sink, and long lineages are cut
by writing a table.  Both go under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, never a machine-local temporary folder.  Only a
local-mode session without that setting (a test or a laptop) gets a private
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  When neither is set, a local-mode session gets a fresh folder;
    any other session is refused, since its executors could not share it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or _context_checkpoint_dir(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="enrichkit-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/enrichkit/{name}-{uuid.uuid4().hex[:12]}"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs assume: UTC session, adaptive execution, no web UI."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "enrichkit") -> SparkSession:
    """A local session with the recommended settings, for tests and small runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in recommended_conf().items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def cut_lineage(df, name: str = "lineage", rows_per_file: int = 0):
    """Materialize ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used where a multi-pass query would otherwise recompute an expensive
    input (decoding) in every branch.  A written table is computed in a
    single job (a reliable RDD checkpoint computes its input twice unless it
    is also cached), is columnar, and survives the loss of the executors that
    wrote it, unlike a cache or a local checkpoint.

    A Parquet writer holds at least 100 rows in memory, and a reader takes up
    to 4,096 rows of a file at once.  ``rows_per_file`` bounds both for rows of
    several MB each; 0 sets no bound.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.mode("errorifexists").option("compression", "zstd")  # text takes a quarter less than with snappy
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext._jsc.getCheckpointDir()
    return current.get() if current.isPresent() else None
