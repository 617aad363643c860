"""Session helpers: time zone, scratch locations and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All epoch, date and hour arithmetic in the jobs is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job scratch tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint folder). When neither is set, a local session gets a private
    folder; on a cluster that would scatter files over the executors' own
    disks, so there it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="citysense-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/citysense/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at a path of any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def require_own_table(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Stop a new checkpoint from writing into a table whose rows are numbered by another's batches."""
    if path_exists(spark, table) and not path_exists(spark, checkpoint):
        raise ValueError(f"{table} was written with another checkpoint; use that one or a new table")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
