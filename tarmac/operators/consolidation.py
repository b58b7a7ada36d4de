"""Reports of the same flight from several sources, brought together in one table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.ontime import FLIGHT_COLUMNS


def consolidate_reports(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct flight record of all ``sources``, with the number of its reports in each.

    Two reports are the same record when all flight columns agree; a null agrees only with a null. The count
    columns are named by the keys of ``sources``, 0 where a source lacks the record. Repeats are added up before
    the shuffle, so a record that is redelivered very often is no hot key.
    """
    marked = [
        reports.select(*FLIGHT_COLUMNS, *[F.lit(int(name == source)).alias(name) for name in sources])
        for source, reports in sources.items()
    ]
    every = reduce(DataFrame.unionByName, marked)
    return every.groupBy(*FLIGHT_COLUMNS).agg(*[F.sum(name).alias(name) for name in sources])
