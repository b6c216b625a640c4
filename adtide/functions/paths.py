"""Delivery paths: folder keys, data-file tests and strict date parsing.

Deliveries live under ``snapshot=S/dt=D/`` or, for older ones,
``snapshot_date=S/date=D/``. Paths are relative to the delivery root.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATA_SUFFIX = ".json.gz"
MARKER_SUFFIX = ".done"


def segment(path: Column, n: int) -> Column:
    """The n-th (1-based) '/'-separated segment of a path, NULL when absent."""
    return F.get(F.split(path, "/"), n - 1)


def last_segment(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def key_value(seg: Column, *keys: str) -> Column:
    """Text after 'key=' when the segment starts with one of the keys, else NULL."""
    out = None
    for k in keys:
        prefix = f"{k}="
        branch = F.when(seg.startswith(prefix), F.substr(seg, F.lit(len(prefix) + 1)))
        out = branch if out is None else out.when(seg.startswith(prefix), F.substr(seg, F.lit(len(prefix) + 1)))
    return out


def snapshot_of(path: Column) -> Column:
    """Snapshot text from the first segment, under either folder naming."""
    return key_value(segment(path, 1), "snapshot", "snapshot_date")


def dt_of(path: Column) -> Column:
    """Data date text from the second segment, under either folder naming."""
    return key_value(segment(path, 2), "dt", "date")


def is_hidden(path: Column) -> Column:
    name = last_segment(path)
    return name.startswith("_") | name.startswith(".")


def is_data_file(path: Column) -> Column:
    """A delivered data file: ends in .json.gz and is not hidden."""
    return path.endswith(DATA_SUFFIX) & ~is_hidden(path)


def strict_date(text: Column) -> Column:
    """The text as a date only when it is exactly yyyy-MM-dd and a real day."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def day_text(ts: Column) -> Column:
    """Calendar day of a timestamp as yyyy-MM-dd."""
    return F.date_format(ts, "yyyy-MM-dd")
