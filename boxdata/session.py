"""Session helpers: building a session for local runs and finding shared folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "boxdata",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so that joins against dictionary-sized tables
    become broadcast joins only after their real size has been measured, and
    skewed shuffle partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system; it is never
    replaced. Only a local-mode session without the setting gets a fresh
    folder of its own, so that tests and single-machine runs work.
    """
    current = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} must name a shared folder for this job")
        current = tempfile.mkdtemp(prefix="boxdata-ckpt-")
        spark.conf.set(CHECKPOINT_DIR_KEY, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def output_dir(spark: SparkSession, name: str) -> str:
    """A path for one job's files that does not exist yet, under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/boxdata-out/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``boxdata`` importable in Python workers (once per Spark context).

    The package folder is zipped into a new folder under the shared
    checkpoint folder and added with ``addPyFile``, which distributes it to
    every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import io
    import zipfile

    from boxdata.sources.files import filesystem
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    zpath = output_dir(spark, "pyfiles").rstrip("/") + "/boxdata.zip"
    fs, p = filesystem(zpath)
    fs.create_dir(os.path.dirname(p), recursive=True)
    with fs.open_output_stream(p) as out:
        out.write(buf.getvalue())
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back (cuts lineage).

    Used where a job reads the same derived rows in several branches, so that
    the rows are computed once and every branch sees the same data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def partitions_for(df, rows_per_task: int = 200_000) -> int:
    """Shuffle partitions that keep a task's share of ``df`` bounded: the session's number, or more for large tables."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows_per_task))


def write_quarantine(rows, name: str, out: str | None = None) -> str:
    """Write records set aside by a job (with their reason) as Parquet; return the folder."""
    target = out or output_dir(rows.sparkSession, f"{name}-quarantine")
    rows.write.parquet(target)
    return target
