"""Stored responses of the annotation server that list a version's tags.

One JSON document per version, ``{"data": {"tags": [{"id", "labelMapId",
"name"}, ...]}}``, in a folder ``namespace=<name>/version_id=<id>``. The
server appends an entry when a tag is renamed or gets another class, so the
last entry of an id is the one in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RESPONSE = "struct<data:struct<tags:array<struct<id:bigint,labelMapId:int,name:string>>>>"
VERSION = ["namespace", "version_id"]


def write(versions: DataFrame, path: str) -> None:
    """Store ``namespace, version_id, tags`` (an array of entries in the server's order) as responses."""
    response = F.to_json(F.struct(F.struct("tags").alias("data")), {"ignoreNullFields": "false"})
    versions.select(*VERSION, response.alias("value")).write.partitionBy(*VERSION).text(path)


def parse(responses: DataFrame) -> DataFrame:
    """``namespace, version_id, pos, id, labelMapId, name, in_force`` of every entry in ``namespace, version_id, value``.

    A response that is not JSON or has no tag list fails the job and is named
    by its version: taken as an empty dictionary, it would drop every class
    of the version. An empty list gives no rows.
    """
    tags = F.from_json("value", RESPONSE)["data"]["tags"]
    problem = F.format_string("no tag list in the response of %s version %s: %s", F.col("namespace"), F.col("version_id"),
                              F.coalesce(F.substring("value", 1, 200), F.lit("nothing")))
    entries = responses.select(*VERSION, "value", tags.alias("tags")).select(
        *VERSION, F.posexplode(F.when(F.col("tags").isNull(), F.raise_error(problem)).otherwise(F.col("tags"))).alias("pos", "tag"))
    last = F.max("pos").over(Window.partitionBy(*VERSION, "id"))
    return entries.select(*VERSION, "pos", "tag.*").withColumn("in_force", F.col("pos") == last)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The entries of all responses stored under ``path``, see :func:`parse`."""
    stored = spark.read.schema("value string, namespace string, version_id long").option("wholetext", True).text(path)
    return parse(stored)
