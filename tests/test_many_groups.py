"""Work on many images and classes at once: same answers as one by one, and sizes that follow the data."""

import glob
import random
import re

import numpy as np
import pytest

from boxdata.functions.matching import greedy_match
from boxdata.operators import detections as dt

from .test_evaluation import DET_SCHEMA


def _boxes(rnd, n):
    corner = np.round(rnd.random((n, 2)) * 0.3, 1)
    return np.hstack([corner, corner + np.round(0.2 + rnd.random((n, 2)) * 0.3, 1)])


def test_caps_get_as_many_tasks_as_suppression(spark, monkeypatch):
    monkeypatch.setattr(dt, "partitions_for", lambda *_: 37)
    one = spark.createDataFrame([("r", 1, "p", 0, 1, 0.9, 0.0, 0.0, 0.5, 0.5)], DET_SCHEMA)
    assert dt.post_process(one).rdd.getNumPartitions() == 37
