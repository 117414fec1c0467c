"""Snapshot object names: ``{root}/{table}_{yyyyMMdd}.csv`` as a file or a folder of parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The root is a scheme and bucket (``s3://bucket``); a snapshot is a file
# ``{table}_{stamp}.csv`` or a part file directly inside a folder of that name.
SNAPSHOT_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)/([a-z_]+)_([0-9]{8})\.csv(/[^/]+)?$"
ROOT_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def object_root(url: Column | str) -> Column:
    """The scheme and bucket of an object URL, e.g. ``s3://bucket``; null if absent."""
    root = F.regexp_extract(_col(url), ROOT_PATTERN, 1)
    return F.when(root != "", root)


def snapshot_part(url: Column | str, group: int) -> Column:
    """One part of a snapshot name (1 root, 2 table, 3 stamp); null when not a snapshot."""
    u = _col(url)
    return F.when(u.rlike(SNAPSHOT_PATTERN), F.regexp_extract(u, SNAPSHOT_PATTERN, group))


def snapshot_path(root: Column | str, table: Column | str, stamp: Column | str) -> Column:
    """``{root}/{table}_{stamp}.csv``."""
    return F.format_string("%s/%s_%s.csv", _col(root), _col(table), _col(stamp))
