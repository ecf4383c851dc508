"""Small shared expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def checkpoint_step(path: Column) -> Column:
    """The global step of a checkpoint path: the integer after the last ``ckpt-``."""
    return F.substring_index(path, "ckpt-", -1).try_cast("long")


def basename(path: Column) -> Column:
    """Text after the last '/' of a path or url."""
    return F.substring_index(path, "/", -1)


def seconds_text(ts: Column) -> Column:
    """Timestamp rendered to whole seconds as ``yyyy-MM-ddTHH:mm:ss``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores added until no column has it (in any case)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
