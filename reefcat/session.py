"""Session settings and the shared work folder.

Jobs that write intermediate or result tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which must be reachable from every executor, so a lost executor never
loses a written table. Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Target bytes per scan split and per shuffle partition after AQE coalescing.
PARTITION_BYTES = 256 << 20

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = PARTITION_BYTES) -> int:
    """Initial shuffle partitions giving about ``target_bytes`` of input each (200 to 200,000).

    AQE coalesces small ones at run time, so erring high costs little while erring low makes
    partitions that spill or fail.
    """
    return max(200, min(200_000, -(-input_bytes // target_bytes)))


def build_session(
    app_name: str = "reefcat", master: str | None = None, input_bytes: int | None = None, **conf: str
) -> SparkSession:
    """A session with the settings the operators assume (UTC session zone, AQE on).

    ``input_bytes`` (the size of the largest table a job reads) sizes the shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if input_bytes is not None:
        conf = {"spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes)), **conf}
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    Read from the running context, else from ``spark.checkpoint.dir``. A local session with neither
    gets a new folder of its own; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="reefcat-work-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{run_id or uuid.uuid4().hex}"
