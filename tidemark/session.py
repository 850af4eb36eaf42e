"""Session settings and shared working folders.

Every job computes calendar dates from UTC instants, so :func:`use_utc` pins the session time zone
before a plan is built. Jobs that write intermediate tables or stream checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never under a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry: adaptive execution re-plans joins and partition counts
# from real shuffle sizes and splits skewed join partitions; the broadcast threshold is the size check
# behind every automatic broadcast.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark", shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so dates of instants are UTC calendar dates."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the context (``SparkContext.getCheckpointDir``) or the ``spark.checkpoint.dir`` setting.
    A local session without one gets a fresh folder, which is safe because local executors share the
    machine; a cluster session without one is an error, since a machine-local folder would not survive
    the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the whole cluster")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder, named after its purpose."""
    return f"{checkpoint_root(spark)}/tidemark-work/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new scratch folder and read back, so later steps don't compute it again."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
