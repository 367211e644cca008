"""Session helpers: the shared storage folder and session settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint directory). Only a local-mode session without one gets
    a fresh temporary folder, because there the local disk is the shared disk.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="loanlens-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Used for small aggregated tables that several branches of a plan read: the
    input behind them is scanned once, and the lineage is cut, so a lost
    executor does not send the job back to the source.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared storage root."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class WorkTables:
    """Tables that a run writes for its own later steps, in a new folder of the shared storage.

    Each can be dropped once nothing reads it any more. Only tables written through the same object
    are ever dropped.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder = spark, fresh_folder(spark, name)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a new table and read it from there."""
        path = f"{self._folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self._written.add(name)
        return self._spark.read.parquet(path)

    def drop(self, name: str) -> None:
        """Delete the files of a table that this object wrote; any other name is an error."""
        self._written.remove(name)
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def local_session(cores: int = 8, app: str = "loanlens") -> SparkSession:
    """A local-mode session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
