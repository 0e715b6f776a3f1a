"""Spark session settings and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that every job benefits from at any scale: adaptive execution
# re-plans joins and coalesces shuffle partitions from runtime sizes, and the
# skew-join rule splits oversized partitions of hot titles.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stored web pages run to tens of kilobytes each; smaller Arrow batches keep a
    # Python worker's batch of pages to a few tens of megabytes.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "marquee", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the default settings plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def small_batches(spark: SparkSession) -> None:
    """Hand Python workers few rows at a time from now on, as the default settings do, in a session built without them.

    For jobs on whole texts: executors and workers keep the buffers of their
    largest batch. A session that allows fewer rows stays as it is.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= int(DEFAULT_CONF[key]):
        spark.conf.set(key, DEFAULT_CONF[key])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``
    (or the one set on the SparkContext). On a cluster, jobs never fall back
    to a machine-local folder, which is lost with its executor; only a local
    session without a setting gets a temporary folder of its own.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # Local mode runs on one machine, so a temporary folder there is shared by every task.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-checkpoints-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder."""
    import uuid

    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
