"""Rows carried through an operator in one column, so that no column of theirs can clash with the operator's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as a single column ``row``."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def unpacked(rows: DataFrame, like: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``like`` out of ``row``; those named in ``changed`` take that value if ``like`` has them."""
    return rows.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in like.columns])
