"""Session construction and shared working folders.

Jobs that write tables or stream state need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; the jobs
read it from the session.  Only a local session without that setting gets a
fresh folder of its own under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every session of this library relies on: UTC days and buckets,
# adaptive execution (coalescing, skew-join splitting, runtime broadcast),
# and a state store that keeps large streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "smogwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured with RECOMMENDED_CONF plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder: ``spark.checkpoint.dir`` of the session.

    When the setting is absent and the session runs in local mode, a new
    folder is made under the temporary directory and registered as the
    checkpoint folder.  A cluster session without the setting is an error,
    because a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/smogwatch/{job}/{uuid.uuid4().hex}"
