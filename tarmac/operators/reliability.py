"""How far travellers can rely on routes and carriers: cancellations, typical and bad delays, trends, rivals.

All questions start from sums per key that Spark combines before the shuffle, so a hub or a dominant carrier is
never gathered row by row. Percentiles are exact: they come from the number of flights per delay value and a
running total over those values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.delays import delay_stats


def exact_percentiles(counts: DataFrame, keys: Sequence[str], value: str, n: str, percents: Mapping[str, int]) -> DataFrame:
    """Per key, one column for each of ``percents``: the smallest value that at least so many percent don't exceed.

    ``counts`` has one row per key and value with its number of occurrences ``n``. The result is always a value
    that occurs. Null values don't count; a key without others has no row.
    """
    known = counts.where(F.col(value).isNotNull() & (F.col(n) > 0))
    so_far = Window.partitionBy(*keys).orderBy(value)
    ranked = known.select(*keys, value, F.sum(n).over(so_far).alias("_upto"), F.sum(n).over(Window.partitionBy(*keys)).alias("_all"))
    reached = lambda percent: F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col(value)))
    return ranked.groupBy(*keys).agg(*[reached(percent).alias(name) for name, percent in percents.items()])


def route_reliability(flights: DataFrame, on_time_minutes: int = 15) -> DataFrame:
    """Per directed route: flights, cancellations, diversions, share on time, median and 90th percentile delay.

    ``flights`` are typed flights with a ``diverted`` flag. Flights with an unknown cancelled flag don't count. A
    flight is on time if it arrives less than ``on_time_minutes`` late; a cancelled one never is. Both percentiles
    are null for a route without a known delay.
    """
    route = ["origin", "dest"]
    flown = ~F.col("cancelled")
    known = flights.where(F.col("cancelled").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull())
    by_delay = known.groupBy(*route, F.when(flown, F.col("arr_delay")).alias("delay")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("cancelled").alias("cancelled"),
        F.count_if(flown & F.col("diverted")).alias("diverted"),
    )
    totals = by_delay.groupBy(*route).agg(
        F.sum("n").alias("n_flights"),
        F.sum("cancelled").alias("n_cancelled"),
        F.sum("diverted").alias("n_diverted"),
        F.sum(F.when(F.col("delay") < on_time_minutes, F.col("n")).otherwise(0)).alias("_on_time"),
    )
    typical = exact_percentiles(by_delay, route, "delay", "n", {"median_delay": 50, "p90_delay": 90})
    return totals.join(typical, route, "left").select(
        *route, "n_flights", "n_cancelled", "n_diverted",
        (F.col("_on_time") / F.col("n_flights")).alias("on_time_share"), "median_delay", "p90_delay",
    )


def with_flight_month(flights: DataFrame) -> DataFrame:
    """Flights with a valid date, with the ``year`` and ``month`` of that date."""
    return flights.where(F.col("flight_date").isNotNull()).withColumns({"year": F.year("flight_date"), "month": F.month("flight_date")})


def route_delay_trend(flights: DataFrame) -> DataFrame:
    """Per directed route and flight month: flights, mean arrival delay, and its change from the calendar month before.

    The change is null if the route has no counted flight in that month, whatever came earlier.
    """
    stats = delay_stats(with_flight_month(flights), ["origin", "dest", "year", "month"], "arr_delay")
    number = F.col("year") * 12 + F.col("month")
    # One row per route and month: a route's history is short whatever its traffic.
    history = Window.partitionBy("origin", "dest").orderBy(number)
    before = F.when(F.lag(number).over(history) == number - 1, F.lag("mean_delay").over(history))
    return stats.select("origin", "dest", "year", "month", "n_flights", "mean_delay", (F.col("mean_delay") - before).alias("change"))


def cancellation_rates(flights: DataFrame) -> DataFrame:
    """Per flight month, carriers ranked by the share of their flights that were cancelled, the lowest first."""
    known = with_flight_month(flights).where(F.col("cancelled").isNotNull() & F.col("carrier").isNotNull())
    rates = known.groupBy("year", "month", "carrier").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count_if("cancelled").alias("n_cancelled")
    ).withColumn("cancelled_share", F.col("n_cancelled") / F.col("n_flights"))
    order = Window.partitionBy("year", "month").orderBy("cancelled_share", "carrier")
    return rates.withColumn("rank", F.row_number().over(order).cast("bigint"))


def delay_vs_rivals(flights: DataFrame) -> DataFrame:
    """Carriers ranked by how much later they arrive than the other carriers on the same directed routes.

    A flight's gap is its arrival delay minus the mean of all rivals' flights on its route. Routes with a single
    carrier say nothing and don't count.
    """
    stats = delay_stats(flights, ["origin", "dest", "carrier"], "arr_delay")
    route = Window.partitionBy("origin", "dest")
    rivals = stats.select(
        "carrier", "total_delay", "n_flights",
        (F.sum("total_delay").over(route) - F.col("total_delay")).alias("_delay"),
        (F.sum("n_flights").over(route) - F.col("n_flights")).alias("_flights"),
    ).where("_flights > 0")
    gap = F.col("total_delay") - F.col("n_flights") * F.col("_delay") / F.col("_flights")
    compared = rivals.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_routes"), F.sum("n_flights").alias("n_flights"),
        (F.sum("total_delay") / F.sum("n_flights")).alias("mean_delay"), (F.sum(gap) / F.sum("n_flights")).alias("mean_gap"),
    )
    # One row per carrier.
    return compared.withColumn("rank", F.row_number().over(Window.orderBy("mean_gap", "carrier")).cast("bigint"))
