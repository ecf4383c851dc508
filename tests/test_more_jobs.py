"""Jobs checked against plain-Python restatements or their stated laws."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from boxdata.plans import dataset as ds
from boxdata.plans import status as sp
from .test_evaluation import _load
from .test_status import brute_version_status

FMT = "%Y-%m-%dT%H:%M:%S"


@pytest.fixture(scope="module")
def status_rows(spark, sf_mid):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf_mid}/status_updates.parquet").collect()]
    return brute_version_status(rows), rows


def test_step_durations(spark, sf_mid, status_rows):
    folded, _ = status_rows
    want = []
    for ns, vid, step, _status, _payload, start, end in folded:
        secs = None
        if start and end:
            secs = int((dt.datetime.strptime(end, FMT) - dt.datetime.strptime(start, FMT)).total_seconds())
        want.append((ns, vid, step, start, end, secs))
    got = [tuple(r) for r in sp.step_durations(spark, sf_mid).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_stalled_versions(spark, sf_mid, status_rows):
    folded, rows = status_rows
    as_of = max(r["ts"] for r in rows)
    per_version = defaultdict(dict)
    status = {}
    for ns, vid, step, st, _p, start, _end in folded:
        per_version[(ns, vid)][step] = start
        status[(ns, vid)] = st
    want = []
    for key, st in status.items():
        if st == "done":
            continue
        start = per_version[key].get(st) if st is not None else None
        hours = None if start is None else (as_of - dt.datetime.strptime(start, FMT)).total_seconds() / 3600
        if hours is None or hours > 72:
            want.append((key[0], key[1], st, start, None if hours is None else round(hours, 6)))
    got = [(r.namespace, r.version_id, r.training_status, r.started_at,
            None if r.hours is None else round(r.hours, 6)) for r in sp.stalled_versions(spark, sf_mid).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_record_deployment(spark, sf_mid, status_rows):
    folded, _ = status_rows
    done = {(ns, vid): dict(p) for ns, vid, step, _s, p, _a, _b in folded if step == "done"}
    deps = sorted((r.asDict() for r in spark.read.parquet(f"{sf_mid}/deployments.parquet").collect()),
                  key=lambda r: (r["requested_at"], r["deployment_id"]))
    want = {}
    for d in deps:
        key = (d["namespace"], d["version_id"])
        if key not in done:
            continue
        payload = want.get(key, (None, None, None, done[key]))[3]
        payload = dict(payload, deploymentUri=d["tf_url"], tfliteUri=d["tflite_url"])
        want[key] = ("done", d["tf_url"], d["tflite_url"], payload)
    got = {(r.namespace, r.version_id): (r.training_status, r.deployment_uri, r.tflite_uri, r.done_payload)
           for r in sp.record_deployment(spark, sf_mid).collect()}
    assert got == want


def test_unpack_inverts_pack(spark, sf_mid):
    packed = {(r.version_id, r.path): r for r in ds.pack_manifest(spark, sf_mid).collect()}
    for r in ds.unpack_manifest(spark, sf_mid).collect():
        p = packed[(r.version_id, r.path)]
        assert ";".join(r.labels) == p.labels
        assert ";".join(str(x) for x in r.label_ids) == p.labelIds
        assert [float(x) for x in p.xmins.split(";")] == r.xmins if p.xmins else r.xmins == []
        assert len(r.labels) == len(r.xmins) == len(r.ymaxs)


@pytest.fixture(scope="module")
def small(spark, sf_small):
    return _load(spark, sf_small)
