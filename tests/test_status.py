"""Status jobs against a plain-Python fold of the same updates, plus the worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxdata.operators import status as st
from boxdata.plans import status as sp

FMT = "%Y-%m-%dT%H:%M:%S"


def python_payload(args):
    pairs = list(zip(args[0::2], args[1::2]))
    out = {}
    for k, v in pairs:
        if k is None:
            continue
        out.pop(k, None)
        out[k] = v
    return out


def python_fold(updates):
    """Fold (ts, seq, update_id, step, payload, new_step) updates in order into (status, data)."""
    status, data = None, {}
    for ts, _seq, _uid, step, payload, new_step in sorted(updates, key=lambda u: u[:3]):
        now = ts.strftime(FMT)
        old = data
        new = {k: dict(v) for k, v in old.items()}
        new[step] = dict(payload)
        if new_step is not None:
            if new_step in new:
                started = now
                if new_step in old and "startedAt" in old[new_step]:
                    started = old[new_step]["startedAt"]
                new[new_step]["startedAt"] = started
            if status != new_step and status in new:
                new[status]["endedAt"] = now
            status = new_step
        data = new
    return status, data


def brute_version_status(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r["received_at"]):
        first.setdefault(r["update_id"], r)
    per_version = {}
    for r in first.values():
        per_version.setdefault((r["namespace"], r["version_id"]), []).append(
            (r["ts"], r["seq"], r["update_id"], r["step"], python_payload(r["args"]), r["new_step"]))
    out = []
    for (ns, vid), ups in per_version.items():
        status, data = python_fold(ups)
        for step, p in data.items():
            payload = {k: v for k, v in p.items() if k not in ("startedAt", "endedAt")}
            out.append((ns, vid, step, status, tuple(sorted(payload.items())),
                        p.get("startedAt"), p.get("endedAt")))
    return sorted(out, key=repr)


def test_version_status_matches_python_fold(spark, sf_mid):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf_mid}/status_updates.parquet").collect()]
    got = sorted(((r.namespace, r.version_id, r.step, r.training_status,
                   tuple(sorted(r.payload.items())), r.started_at, r.ended_at)
                  for r in sp.version_status(spark, sf_mid).collect()), key=repr)
    assert got == brute_version_status(rows)


def test_parse_status_args(spark, sf_mid):
    got = sp.parse_status_args(spark, sf_mid).collect()
    src = spark.read.parquet(f"{sf_mid}/status_updates.parquet").collect()
    assert sorted((r.update_id, tuple(sorted(r.payload.items()))) for r in got) == \
        sorted((r.update_id, tuple(sorted(python_payload(r.args).items()))) for r in src)


def test_payload_odd_and_repeated_keys(spark):
    df = spark.createDataFrame([(["a", "1", "b", "2", "a", "3", "c"],), ([],), (["x"],)], "args array<string>")
    got = [r.p for r in df.select(st.args_payload(F.col("args")).alias("p")).collect()]
    assert got == [{"b": "2", "a": "3"}, {}, {}]


def _ts(h):
    return dt.datetime(2026, 3, 1, h, 0, 0)


def test_fold_worked_case(spark):
    # Status updates made up for the test.
    rows = [
        (1, "ns", 1, _ts(1), 0, "createDataset", "createDataset", ["a", "1"], _ts(1)),
        (2, "ns", 1, _ts(2), 1, "startTrainingJob", "startTrainingJob", ["b", "1"], _ts(2)),
        (3, "ns", 1, _ts(3), 2, "startTrainingJob", "startTrainingJob", ["c", "1"], _ts(3)),
        (4, "ns", 1, _ts(4), 3, "done", "done", [], _ts(4)),
        (4, "ns", 1, _ts(4), 3, "done", "done", [], _ts(5)),
    ]
    schema = ("update_id long, namespace string, version_id long, ts timestamp_ntz, seq long, "
              "step string, new_step string, args array<string>, received_at timestamp")
    df = spark.createDataFrame(rows, schema)
    got = {r.step: (r.training_status, r.payload, r.started_at, r.ended_at)
           for r in st.step_rows(st.fold_versions(df)).collect()}
    aggregated = {r.step: (r.training_status, r.payload, r.started_at, r.ended_at)
                  for r in st.step_table(df).collect()}
    assert aggregated == got
    t = {h: _ts(h).strftime(FMT) for h in range(1, 5)}
    assert got == {
        "createDataset": ("done", {"a": "1"}, t[1], t[2]),
        "startTrainingJob": ("done", {"c": "1"}, t[2], t[4]),
        "done": ("done", {}, t[4], None),
    }


def test_null_and_different_new_step(spark):
    # Status updates made up for the test.
    rows = [
        (1, "ns", 1, _ts(1), 0, "createDataset", None, ["a", "1"], _ts(1)),
        (2, "ns", 1, _ts(2), 1, "createDataset", "createTfRecord", [], _ts(2)),
        (3, "ns", 1, _ts(3), 2, "createTfRecord", "createTfRecord", ["k", "v"], _ts(3)),
    ]
    schema = ("update_id long, namespace string, version_id long, ts timestamp_ntz, seq long, "
              "step string, new_step string, args array<string>, received_at timestamp")
    df = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r) for r in st.step_rows(st.fold_versions(df)).select(
        "step", "training_status", "started_at", "ended_at").collect())
    assert got == sorted(tuple(r) for r in st.step_table(df).select(
        "step", "training_status", "started_at", "ended_at").collect())
    ups = [(r[3], r[4], r[0], r[5], python_payload(r[7]), r[6]) for r in rows]
    status, data = python_fold(ups)
    want = sorted((s, status, p.get("startedAt"), p.get("endedAt")) for s, p in data.items())
    assert got == want


@pytest.mark.parametrize("job", [sp.step_durations, sp.stalled_versions, sp.record_deployment])
def test_derived_status_jobs_run(spark, sf_mid, job):
    df = job(spark, sf_mid)
    assert df.count() >= 0


def test_literal_fold_matches_python_fold(spark, sf_mid):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf_mid}/status_updates.parquet").collect()]
    df = spark.read.parquet(f"{sf_mid}/status_updates.parquet")
    got = sorted(((r.namespace, r.version_id, r.step, r.training_status,
                   tuple(sorted(r.payload.items())), r.started_at, r.ended_at)
                  for r in st.step_rows(st.fold_versions(df)).collect()), key=repr)
    assert got == brute_version_status(rows)


def test_stream_counts_an_update_once_across_versions(spark, tmp_path):
    """Made-up updates: one id is delivered for two versions, in one file and across files."""
    from boxdata.operators import status
    from boxdata.streaming import status_stream
    schema = ("update_id long, namespace string, version_id long, ts timestamp_ntz, seq long, step string, "
              "new_step string, args array<string>, received_at timestamp")
    at = [dt.datetime(2024, 1, 1, h) for h in range(6)]
    files = [[(1, "ns", 1, at[0], 0, "a", "a", ["k", "v"], at[0]), (1, "ns", 2, at[1], 0, "a", "a", ["k", "late"], at[1]),
              (2, "ns", 3, at[2], 0, "b", "b", [], at[2])],
             [(2, "ns", 1, at[3], 1, "b", "b", [], at[3]), (3, "ns", 1, at[4], 2, "c", "c", None, at[4])]]
    paths = {name: str(tmp_path / name) for name in ("source", "table", "checkpoint")}
    for rows in files:  # the stream stops after the first file and goes on with the second
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(paths["source"])
        source = spark.readStream.schema(schema).parquet(paths["source"])
        status_stream.run(spark, source, paths["table"], paths["checkpoint"]).awaitTermination()
    got = status_stream.current_table(spark, paths["table"]).select("version_id", "step", "training_status").collect()
    want = status.fold_versions(spark.createDataFrame(files[0] + files[1], schema))
    assert sorted(map(tuple, got)) == [(1, "a", "c"), (1, "c", "c"), (3, "b", "b")]
    assert {(r.version_id, r.training_status) for r in got} == \
        {(r.version_id, r.training_status) for r in want.select("version_id", "training_status").collect()}
