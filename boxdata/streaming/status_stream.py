"""Model-version status kept current from a stream of status updates.

Only the first delivery of an ``update_id`` counts, whatever version later ones
name; files are expected to hold updates as they were received. State per
version is the list of its updates (a workflow has a handful); every
micro-batch that touches a version refolds them in ``(ts, seq, update_id)``
order, so late updates land where they belong. The per-version fold is the
same rule as :mod:`boxdata.operators.status`.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout

from boxdata.session import ship_package
from boxdata.streaming import changelog

OUTPUT_SCHEMA = ("namespace string, version_id long, step string, training_status string, "
                 "payload map<string,string>, started_at string, ended_at string")
STATE_SCHEMA = "updates string"
KEYS = ["namespace", "version_id"]


def args_payload(args) -> dict:
    out: dict = {}
    items = list(args) if args is not None else []
    for i in range(0, len(items) - 1, 2):
        k, v = items[i], items[i + 1]
        if k is None:
            continue
        out.pop(k, None)
        out[k] = v
    return out


def fold(updates: list) -> tuple:
    """Fold ``[ts_text, seq, update_id, step, args, new_step]`` updates, already in order."""
    status, data = None, {}
    for at, _seq, _uid, step, args, new_step in updates:
        old = data
        new = {k: dict(v) for k, v in old.items()}
        new[step] = args_payload(args)
        if new_step is not None:
            if new_step in new:
                started = old.get(new_step, {}).get("startedAt", at) if new_step in old else at
                new[new_step]["startedAt"] = started
            if status != new_step and status in new:
                new[status]["endedAt"] = at
            status = new_step
        data = new
    return status, data


def _fold_group(key, batches, state):
    stored = json.loads(state.get[0]) if state.exists else []
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            stored.append([pd.Timestamp(r.ts).isoformat(sep=" "), int(r.seq), int(r.update_id), r.step,
                           list(r.args) if r.args is not None else [], r.new_step])
    state.update((json.dumps(stored),))
    ups = [[pd.Timestamp(e[0]).strftime("%Y-%m-%dT%H:%M:%S"), e[1], e[2], e[3], e[4], e[5]]
           for e in sorted(stored, key=lambda e: (e[0], e[1], e[2]))]
    status, data = fold(ups)
    rows = [{"namespace": key[0], "version_id": key[1], "step": s, "training_status": status,
             "payload": {k: v for k, v in p.items() if k not in ("startedAt", "endedAt")},
             "started_at": p.get("startedAt"), "ended_at": p.get("endedAt")}
            for s, p in data.items()]
    yield pd.DataFrame(rows, columns=["namespace", "version_id", "step", "training_status",
                                      "payload", "started_at", "ended_at"])


def status_updates_stream(updates: DataFrame) -> DataFrame:
    """Per micro-batch, the full current step rows of every version the batch touched."""
    ship_package(updates.sparkSession)
    return updates.dropDuplicates(["update_id"]).groupBy(*KEYS).applyInPandasWithState(
        _fold_group, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def run(spark: SparkSession, source: DataFrame, table: str, checkpoint: str,
        available_now: bool = True):
    """Start (or resume) the stream into the version table; returns the query."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, table, batch_id, changelog.last_written(KEYS))
    writer = (status_updates_stream(source).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The version table: every version's step rows as last written."""
    return changelog.current(spark, table, KEYS).select(
        "namespace", "version_id", "step", "training_status", "payload", "started_at", "ended_at")
