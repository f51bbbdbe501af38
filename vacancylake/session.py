"""Session settings the jobs rely on, and the shared working folder for durable outputs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC instants, adaptive execution (runtime coalescing and skew-join
# splitting), ANSI semantics, Arrow batches for the few vectorised Python helpers, runtime Bloom
# filters for the semi-join of a batch's ids against the event log, and a RocksDB state store
# for the unbounded deduplication state of the page stream.
RECOMMENDED_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Whether Spark removes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Most bytes of rows that a task hands to Python at once. A batch stands in memory several times, in Spark and in
# the worker, and both keep that memory, so long texts must not travel by the thousands.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
WHILE_WRITING = {SHUFFLE_CLEANUP: "true", BATCH_BYTES: str(2 << 20)}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName("vacancylake")
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local
    session without that setting gets a fresh private folder, which is then recorded as the
    session's checkpoint folder; a cluster session without it is an error, because a
    machine-local folder would not be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="vacancylake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one run of one job."""
    import uuid

    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and read it back.

    This cuts the lineage like a checkpoint, but computes the plan only once, stores it
    columnar, and survives the loss of any executor. The shuffle files behind it are removed once
    it is written. Python helpers get their rows in small batches.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    before = {key: spark.conf.get(key) for key in WHILE_WRITING}
    for key, value in WHILE_WRITING.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.parquet(path)
