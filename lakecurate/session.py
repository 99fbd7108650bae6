"""Session settings, input tables and shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  UTC makes dates and timestamps independent of
# the machine; AQE coalesces small shuffle partitions and splits skewed ones.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state (seen landing paths) lives in RocksDB, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs build plans from hundreds of column expressions.  Recording the
    # Python call site of every API call costs several JVM round trips per
    # call on the driver; error messages still name the failing expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lakecurate", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Jobs that materialise intermediate tables or lakes write them here, never
    to a machine-local temporary folder, so a lost executor does not lose them.
    The folder is named ``<name>-<uuid>`` and is never reused.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


class Tables:
    """The input tables of one lake snapshot: ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def venda_raw(self) -> DataFrame:
        return self.read("venda_raw")

    @property
    def venda_db(self) -> DataFrame:
        return self.read("venda_db")

    @property
    def funcionario_http(self) -> DataFrame:
        return self.read("funcionario_http")

    @property
    def categoria_drop(self) -> DataFrame:
        return self.read("categoria_drop")

    @property
    def lake_files(self) -> DataFrame:
        return self.read("lake_files")
