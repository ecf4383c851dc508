"""Model-version status: payload parsing and the status fold.

A version's status record is ``(status, data)`` where ``data`` maps each
workflow step to a string map (its payload plus ``startedAt``/``endedAt``).
Updates are folded in ``(ts, seq, update_id)`` order:

1. ``data[step]`` becomes the update's payload, replacing older times too.
2. If ``new_step`` is null nothing else changes.
3. If ``new_step`` is in ``data`` its ``startedAt`` is the value stored before
   this update, else the update's time.
4. If the previous status differs from ``new_step`` and is in ``data``, its
   ``endedAt`` becomes the update's time. The status becomes ``new_step``.

:func:`step_table` computes the fold's result with grouped aggregates and
one carried-forward column, so no version's updates are gathered in one
place. :func:`fold_versions` states the fold literally, as a JVM-side
``aggregate`` over a version's sorted updates; it serves as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxdata.functions.common import seconds_text

STARTED, ENDED = "startedAt", "endedAt"
STATE_TYPE = "struct<status:string,data:map<string,map<string,string>>>"


def args_payload(args: Column) -> Column:
    """Alternating keys and values to a map: an odd last element is dropped, the last duplicate wins."""
    n_pairs = F.floor(F.size(args) / 2).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), n_pairs - 1),
                        lambda i: F.struct(F.get(args, i * 2).alias("k"), F.get(args, i * 2 + 1).alias("v")))
    pairs = F.when(n_pairs > 0, pairs).otherwise(
        F.array().cast("array<struct<k:string,v:string>>"))
    empty = F.create_map().cast("map<string,string>")
    return F.aggregate(
        F.filter(pairs, lambda p: p["k"].isNotNull()), empty,
        lambda acc, p: F.map_concat(F.map_filter(acc, lambda k, v: k != p["k"]),
                                    F.create_map(p["k"], p["v"])))


def _put(m: Column, key: Column, value: Column) -> Column:
    """``m`` with ``key`` set to ``value`` (any earlier entry replaced)."""
    return F.map_concat(F.map_filter(m, lambda k, v: k != key), F.create_map(key, value))


def fold_step(acc: Column, u: Column) -> Column:
    """Apply one update ``u`` (step, args, new_step, at) to a status record."""
    old = acc["data"]
    at = u["at"]
    d1 = _put(old, u["step"], args_payload(u["args"]))
    new = u["new_step"]
    prev_start = F.element_at(F.element_at(old, new), F.lit(STARTED))
    started = F.coalesce(
        F.when(F.map_contains_key(old, new), prev_start), at)
    d2 = F.when(F.map_contains_key(d1, new),
                _put(d1, new, _put(F.element_at(d1, new), F.lit(STARTED), started))).otherwise(d1)
    prev = acc["status"]
    ends = prev.isNotNull() & (prev != new) & F.map_contains_key(d2, F.coalesce(prev, F.lit("")))
    d3 = F.when(ends, _put(d2, prev, _put(F.element_at(d2, prev), F.lit(ENDED), at))).otherwise(d2)
    return F.when(new.isNull(), F.struct(prev.alias("status"), d1.alias("data"))).otherwise(
        F.struct(new.alias("status"), d3.alias("data")))


def unique_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id: a report delivered twice counts once (the first delivery)."""
    cols = [c for c in updates.columns if c != "update_id"]
    first = F.min_by(F.struct(*cols), F.col("received_at"))
    return updates.groupBy("update_id").agg(first.alias("u")).select("update_id", "u.*")


def fold_versions(updates: DataFrame) -> DataFrame:
    """Final ``(training_status, data)`` of each version from its de-duplicated updates."""
    u = unique_updates(updates).select(
        "namespace", "version_id",
        F.struct("ts", "seq", "update_id", "step", "args",
                 "new_step", seconds_text(F.col("ts")).alias("at")).alias("u"))
    grouped = u.groupBy("namespace", "version_id").agg(F.array_sort(F.collect_list("u")).alias("us"))
    zero = F.struct(F.lit(None).cast("string").alias("status"),
                    F.create_map().cast("map<string,map<string,string>>").alias("data"))
    final = F.aggregate("us", zero, fold_step)
    return grouped.select("namespace", "version_id", final.alias("state")).select(
        "namespace", "version_id", F.col("state.status").alias("training_status"),
        F.col("state.data").alias("data"))


def without_times(payload: Column) -> Column:
    return F.map_filter(payload, lambda k, v: ~k.isin(STARTED, ENDED))


def step_rows(folded: DataFrame) -> DataFrame:
    """One row per (version, step) of the final data with payload and times."""
    e = folded.select("namespace", "version_id", "training_status",
                      F.explode("data").alias("step", "p"))
    return e.select("namespace", "version_id", "step", "training_status",
                    without_times(F.col("p")).alias("payload"),
                    F.element_at("p", F.lit(STARTED)).alias("started_at"),
                    F.element_at("p", F.lit(ENDED)).alias("ended_at"))


def parse_time(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss"))


def step_table(updates: DataFrame) -> DataFrame:
    """Final status rows of every (version, step), without collecting a version's updates.

    The fold's result can be stated per step ``s`` through a few order
    statistics over the version's de-duplicated updates, in
    ``(ts, seq, update_id)`` order:

    * the payload is that of the last update with ``step = s`` (``L``);
    * a *reset* is an update with ``step = s`` whose ``new_step`` is null or
      another step; after the last reset ``R`` the start is ``R``'s own
      ``startedAt`` if its payload has one, else the time of the first later
      update with ``new_step = s`` (with no reset: the first such update from
      the step's first update on);
    * the end is the time of the last update from ``L`` on whose previous
      status is ``s`` and whose ``new_step`` is another step, else ``L``'s own
      ``endedAt``;
    * the status is the last non-null ``new_step``.

    Only the previous status needs the order; it is carried forward over
    sampled ranges (:func:`boxdata.operators.ranking.previous_non_null`).
    Everything else is grouped aggregation with a partial, map-side step.
    """
    from boxdata.operators.ranking import previous_non_null
    keys = ["namespace", "version_id"]
    u = unique_updates(updates).select(
        *keys, "update_id", "ts", "seq", "step", "new_step",
        args_payload(F.col("args")).alias("payload"), seconds_text(F.col("ts")).alias("at"))
    u = previous_non_null(u, keys, ["ts", "seq", "update_id"], "new_step", "prev")
    o = F.struct("ts", "seq", "update_id")
    u = u.withColumn("o", o)
    reset = F.col("new_step").isNull() | (F.col("new_step") != F.col("step"))
    steps = u.groupBy(*keys, "step").agg(
        F.min("o").alias("first_o"), F.max("o").alias("last_o"),
        F.max_by("payload", "o").alias("payload"),
        F.max(F.when(reset, F.col("o"))).alias("reset_o"),
        F.max_by(F.when(reset, F.element_at("payload", F.lit(STARTED))), F.when(reset, F.col("o")))
        .alias("reset_started"))
    sets = (u.where(F.col("new_step").isNotNull())
            .select(*keys, F.col("new_step").alias("step"), "o", "at")
            .join(steps.select(*keys, "step", "first_o", "reset_o"), [*keys, "step"])
            .where((F.col("o") >= F.col("first_o"))
                   & (F.col("reset_o").isNull() | (F.col("o") > F.col("reset_o"))))
            .groupBy(*keys, "step").agg(F.min_by("at", "o").alias("first_set")))
    ends = (u.where(F.col("new_step").isNotNull() & F.col("prev").isNotNull()
                    & (F.col("new_step") != F.col("prev")))
            .select(*keys, F.col("prev").alias("step"), "o", "at")
            .join(steps.select(*keys, "step", "last_o"), [*keys, "step"])
            .where(F.col("o") >= F.col("last_o"))
            .groupBy(*keys, "step").agg(F.max_by("at", "o").alias("last_end")))
    status = (u.where(F.col("new_step").isNotNull()).groupBy(*keys)
              .agg(F.max_by("new_step", "o").alias("training_status")))
    started = F.when(F.col("reset_o").isNotNull() & F.col("reset_started").isNotNull(),
                     F.col("reset_started")).otherwise(F.col("first_set"))
    ended = F.coalesce(F.col("last_end"), F.element_at("payload", F.lit(ENDED)))
    return (steps.join(sets, [*keys, "step"], "left").join(ends, [*keys, "step"], "left")
            .join(status, keys, "left")
            .select(*keys, "step", "training_status", without_times(F.col("payload")).alias("payload"),
                    started.alias("started_at"), ended.alias("ended_at")))
