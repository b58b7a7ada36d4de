"""Keyed result tables as DataFrames: set difference, deletes, upserts, group refreshes and lookups.

Each operator is a join, so it runs on the executors whatever the table size; the saving side is in
``tarmac.sinks.files``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stale_members(old: DataFrame, new: DataFrame, group_by: Sequence[str], member: Sequence[str]) -> DataFrame:
    """Members of ``old`` whose group appears in ``new`` but who are not among that group's new rows.

    Groups absent from ``new`` are not examined.
    """
    keys = [*group_by, *member]
    touched = new.select(*group_by).distinct()
    return (
        old.join(touched, list(group_by), "left_semi")
        .join(new.select(*keys), keys, "left_anti")
        .select(*keys)
    )


def delete_keys(table: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``table`` without the rows whose full key is in ``doomed``; absent keys change nothing."""
    return table.join(doomed.select(*keys).distinct(), list(keys), "left_anti")


def latest_per_key(changes: DataFrame, keys: Sequence[str], version: Sequence[Column]) -> DataFrame:
    """The last change per key by ``version``; a repeated change is kept once."""
    cols = [c for c in changes.columns if c not in keys]
    latest = F.max_by(F.struct(*cols), F.struct(*version)).alias("_row")
    return changes.groupBy(*keys).agg(latest).select(*keys, "_row.*")


def upsert(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert each change or replace the row with its key whole; untouched rows stay. Idempotent."""
    kept = table.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.select(*table.columns))


def refresh_groups(table: DataFrame, new: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Every group present in ``new`` becomes exactly its new rows; other groups keep their old rows."""
    touched = new.select(*group_by).distinct()
    kept = table.join(touched, list(group_by), "left_anti")
    return kept.unionByName(new.select(*table.columns))


def lookup(table: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose key is requested; a key that is not stored gives no row.

    On a table partitioned by the first key, the semi-join lets dynamic partition pruning skip the
    folders of keys nobody asked for.
    """
    return table.join(wanted.select(*keys).distinct(), list(keys), "left_semi")
