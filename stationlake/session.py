"""Session settings and the storage locations the jobs write to.

Jobs never invent machine-local folders on a cluster: lineage is cut in the folder the
cluster names in `spark.checkpoint.dir`, and tables are written under the warehouse
(`spark.sql.warehouse.dir`, or `stationlake.warehouse` when set). A private temporary
folder is taken only for a local-mode session that names neither.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_KEY = "stationlake.warehouse"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stationlake", driver_memory: str = "8g") -> SparkSession:
    """A session tuned for these jobs: AQE with skew-join splitting, UTC, no web UI."""
    spark = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the session; only a local-mode session without one gets a fresh private
    folder. A cluster session without `spark.checkpoint.dir` is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationlake-ckpt-"))
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs publish."""
    return (spark.conf.get(WAREHOUSE_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def table_path(spark: SparkSession, input_dir: str, *parts: str) -> str:
    """Location of a published table for one input folder, e.g. `<warehouse>/stationlake/raw-1f0c52ab9d/stations`.

    The folder's base name is there for people; a key of its full URI keeps inputs apart.
    """
    uri = input_dir.rstrip("/")
    if ":" not in uri.split("/")[0]:
        uri = os.path.abspath(uri)
    key = hashlib.sha1(uri.encode()).hexdigest()[:10]
    return "/".join([warehouse_dir(spark), "stationlake", f"{uri.rsplit('/', 1)[-1]}-{key}", *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a small intermediate result in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
