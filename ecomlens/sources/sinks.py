"""Writers for report tables, and the shared folder for state and lineage cuts.

Report tables are plain Parquet folders. A full rebuild replaces the folder; an
incremental refresh overwrites only the day partitions present in the new rows
(dynamic partition overwrite), leaving the other days untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole content of the table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_days(df: DataFrame, path: str, day_col: str) -> None:
    """Replace only the ``day_col`` partitions that occur in ``df``."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(day_col)
       .parquet(path))


def publish_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` to a new folder under ``root/name`` and point the catalog view ``name`` at it.

    The view changes only once all rows are written, so readers see the former table until
    then, and a failed write leaves it as it was. The view outlives the session wherever the
    catalog does. Former folders stay until the caller's own retention removes them. Returns
    the new folder.
    """
    build = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{name}/{build}"
    df.write.parquet(path)
    quoted = path.replace("`", "``")
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{quoted}`")
    return path


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet. Other errors are raised."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return df if df.columns else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    State of incremental and streaming jobs, saved models and lineage cuts live here,
    never on a machine-local path. A session running in local mode without the setting
    (a single machine, as in tests) gets a fresh temporary folder; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ecomlens-checkpoints-"))
        d = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared checkpoint folder, with its
    lineage cut there.

    The frame is cached while the checkpoint is written, so the count that materialises
    it and the checkpoint write read the same computed partitions instead of running the
    plan twice. A lost executor then recomputes from the checkpoint files, not from the
    source scan.
    """
    shared_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out
