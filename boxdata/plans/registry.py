"""The registry of trained model versions: best run and checkpoint, status, and where the exported models live."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxdata import tables
from boxdata.operators import status as st
from boxdata.plans.status import deployment_state
from boxdata.session import output_dir
from boxdata.sources import snapshots

KEYS = ["namespace", "version_id"]
