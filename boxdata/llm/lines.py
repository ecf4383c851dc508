"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxdata.session import output_dir

SALTS = 32
UNSEEN = r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>"
BREAK = r"(?i)</?(p|br|div|li|ul|ol|h[1-6]|nav|article|section|header|footer|table|tr|blockquote|pre)\b[^>]*>"


def page_lines(html: Column) -> Column:
    """Lines of a page's visible text, in order: block tags end a line, other tags vanish."""
    shown = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, UNSEEN, "\n"), BREAK, "\n"), r"<[^>]*>", "")
    return F.array_remove(F.split(shown, r"\s*[\n\r]\s*"), "")


def remove_site_lines(pages: DataFrame, most: float = 0.3, least_pages: int = 3) -> DataFrame:
    """``page_id, host, n_lines, n_removed, text``: each page without its site's boilerplate.

    A line goes if more than ``most`` of the pages of the same host hold it
    and at least ``least_pages`` do, so that a small site keeps its text. The
    host is taken from ``url`` in lower case; pages without one form a site
    of their own. Null or empty pages have no lines and empty text.
    Repeated rows count as pages. A host has at most (mean lines per page) /
    ``most`` such lines, so they travel as one array a host, in ``SALTS``
    copies among which a large site's pages are spread. Pages are parsed once,
    into a table under the checkpoint folder.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")
    parsed = output_dir(pages.sparkSession, "page-lines") + "/table"
    pages.select("page_id", host.alias("host"), salt.alias("salt"),
                 page_lines(F.coalesce("html", F.lit(""))).alias("lines")).write.parquet(parsed)
    parts = pages.sparkSession.read.parquet(parsed)
    marks = parts.select("host", F.explode(F.array_append(F.array_distinct(
        F.transform("lines", lambda x: F.xxhash64(x))), F.lit(None).cast("long"))).alias("line"))
    counts = marks.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.where("line is null").select("host", F.col("n").alias("total"))
    common = (counts.where(F.col("line").isNotNull() & (F.col("n") >= least_pages)).join(totals, "host")
              .where(F.col("n") > most * F.col("total")).groupBy("host").agg(F.collect_list("line").alias("common"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    known = F.coalesce("common", F.array().cast("array<bigint>"))
    kept = F.filter("lines", lambda x: ~F.array_contains(F.col("known"), F.xxhash64(x)))
    return (parts.join(common, ["host", "salt"], "left").withColumn("known", known).withColumn("kept", kept)
            .select("page_id", "host", F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).alias("n_removed"), F.array_join("kept", "\n").alias("text")))
