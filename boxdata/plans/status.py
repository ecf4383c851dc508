"""Jobs over model-version status updates and deployments."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxdata import tables
from boxdata.operators import status as st
from boxdata.session import output_dir
from boxdata.streaming import changelog


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "status_updates")


def parse_status_args(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each update's alternating argument list as a key-value payload."""
    return _updates(spark, tables_dir).select(
        "update_id", "received_at", st.args_payload(F.col("args")).alias("payload"))


def version_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version's final status and each step's payload, start and end time."""
    return st.step_table(_updates(spark, tables_dir))


def step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds each version spent in each step (null when a time is missing)."""
    rows = version_status(spark, tables_dir)
    secs = (F.unix_timestamp(st.parse_time(F.col("ended_at")))
            - F.unix_timestamp(st.parse_time(F.col("started_at"))))
    return rows.select("namespace", "version_id", "step", "started_at", "ended_at",
                       secs.cast("long").alias("seconds"))


STALL_HOURS = 72


def stalled_versions(spark: SparkSession, tables_dir: str, as_of=None,
                     limit_hours: float = STALL_HOURS) -> DataFrame:
    """Versions not done whose current step started more than ``limit_hours`` before ``as_of``.

    ``as_of`` defaults to the latest update time in the table.
    """
    updates = _updates(spark, tables_dir)
    if as_of is None:
        as_of = updates.agg(F.max("ts")).first()[0]
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    rows = st.step_table(updates)
    current = rows.where(F.col("step") == F.col("training_status")).select(
        "namespace", "version_id", "started_at")
    versions = rows.select("namespace", "version_id", "training_status").distinct()
    start_ts = st.parse_time(F.col("started_at"))
    hours = (F.unix_micros(as_of_col.cast("timestamp"))
             - F.unix_micros(start_ts.cast("timestamp"))) / 3.6e9
    out = (versions.join(current, ["namespace", "version_id"], "left")
           .select("namespace", "version_id", "training_status", "started_at", hours.alias("hours")))
    not_done = F.col("training_status").isNull() | (F.col("training_status") != "done")
    return out.where(not_done & (F.col("hours").isNull() | (F.col("hours") > limit_hours)))


def record_deployment(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Set the done step's deployment locations of each deployed version and mark it done.

    Deployments apply in (requested_at, deployment_id) order, each overwriting
    both locations, so the last one decides them. Deployments of versions
    without a done step go to ``<out>/_quarantine``. The state of the deployed
    versions is upserted into the table ``<out>/versions``: what earlier runs
    have written of other versions stays.
    """
    target = out or output_dir(spark, "deployments")
    table = posixpath.join(target, "versions")
    batch = changelog.next_batch(table)
    changelog.write_batch(deployment_quarantine(spark, tables_dir), posixpath.join(target, "_quarantine"), batch)
    changelog.write_batch(deployment_state(spark, tables_dir), table, batch)
    return changelog.current(spark, table, ["namespace", "version_id"])


def deployment_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployed versions with a done step: final locations, status and done payload."""
    rows = version_status(spark, tables_dir).where(F.col("step") == "done")
    last = (tables.load(spark, tables_dir, "deployments")
            .groupBy("namespace", "version_id")
            .agg(F.max_by(F.struct("tf_url", "tflite_url"),
                          F.struct("requested_at", "deployment_id")).alias("d")))
    joined = rows.join(last, ["namespace", "version_id"])
    payload = F.map_concat(
        F.map_filter("payload", lambda k, v: ~k.isin("deploymentUri", "tfliteUri")),
        F.create_map(F.lit("deploymentUri"), F.col("d.tf_url"),
                     F.lit("tfliteUri"), F.col("d.tflite_url")))
    return joined.select("namespace", "version_id", F.lit("done").alias("training_status"),
                         F.col("d.tf_url").alias("deployment_uri"),
                         F.col("d.tflite_url").alias("tflite_uri"), payload.alias("done_payload"))


def deployment_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployments of versions whose status data has no done step."""
    done = version_status(spark, tables_dir).where(F.col("step") == "done").select(
        "namespace", "version_id")
    return (tables.load(spark, tables_dir, "deployments")
            .join(done, ["namespace", "version_id"], "left_anti")
            .withColumn("reason", F.lit("no_done_step")))
