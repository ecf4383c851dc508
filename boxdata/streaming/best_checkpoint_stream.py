"""Each run's best evaluation step and checkpoint, kept current from a stream of log events.

State per run holds, for every step, the last write of the mAP tag by
``(file, seq, position)``, so an event arriving after a later write of the
same key does not override it. Each micro-batch emits the touched runs'
best step (a null best step when no usable value is left); the sink looks up
the newest checkpoint at or before it in the static checkpoint table.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from boxdata.operators import metrics as m
from boxdata.session import ship_package
from boxdata.streaming import changelog

BEST_SCHEMA = "run string, best_step long, best_map float"
STATE_SCHEMA = "writes string"


def _best_group(key, batches, state):
    writes = json.loads(state.get[0]) if state.exists else {}
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            order = [r.file, int(r.seq), int(r.pos)]
            step = str(int(r.step))
            value = None if r.value is None or (isinstance(r.value, float) and math.isnan(r.value)) \
                else float(r.value)
            if step not in writes or order > writes[step][0]:
                writes[step] = [order, value]
    state.update((json.dumps(writes),))
    usable = [(v[1], -int(s)) for s, v in writes.items() if v[1] is not None]
    if usable:
        value, neg_step = max(usable)
        row = {"run": key[0], "best_step": -neg_step, "best_map": value}
    else:
        row = {"run": key[0], "best_step": None, "best_map": None}
    yield pd.DataFrame([row], columns=["run", "best_step", "best_map"])


def best_steps_stream(events: DataFrame) -> DataFrame:
    """Per micro-batch, the current best mAP step of every run the batch touched."""
    ship_package(events.sparkSession)
    scalars = m.scalar_metrics(events).where(F.col("tag") == m.MAP_TAG)
    return scalars.groupBy("run").applyInPandasWithState(
        _best_group, BEST_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def run(spark: SparkSession, source: DataFrame, checkpoints: DataFrame, table: str,
        checkpoint: str, available_now: bool = True):
    """Start (or resume) the stream into the best-checkpoint table; returns the query."""
    ckpts = m.checkpoint_steps(checkpoints)

    def sink(batch: DataFrame, batch_id: int) -> None:
        best = batch.withColumnRenamed("best_map", "best_value")
        usable = m.best_checkpoint(best.where(F.col("best_step").isNotNull()), ckpts)
        gone = best.where(F.col("best_step").isNull()).select(
            "run", "best_step", F.col("best_value").alias("best_map"),
            F.lit(None).cast("string").alias("ckpt_path"))
        changelog.write_batch(usable.unionByName(gone), table, batch_id, changelog.last_written(["run"]))
    writer = (best_steps_stream(source).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_table(spark: SparkSession, table: str) -> DataFrame:
    return (changelog.current(spark, table, ["run"]).where(F.col("best_step").isNotNull())
            .select("run", "best_step", "best_map", "ckpt_path"))
