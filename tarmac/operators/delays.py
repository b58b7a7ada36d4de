"""Delay statistics and the rankings built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ranking import top_k, top_k_per_group

# English weekday names, 1 = Monday to 7 = Sunday.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def flown(flights: DataFrame) -> DataFrame:
    """Flights whose cancelled flag is known and false; an unknown flag drops the row."""
    return flights.where(F.col("cancelled") == F.lit(False))


def delay_stats(flights: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """(keys..., total_delay, n_flights, mean_delay) over not-cancelled flights with a finite ``measure``.

    Rows with a null key are not counted. Sum and count are combined map-side, so a hot key costs one
    partial aggregate per task.
    """
    usable = flown(flights).where(F.col(measure).isNotNull())
    for k in keys:
        usable = usable.where(F.col(k).isNotNull())
    return (
        usable.groupBy(*keys)
        .agg(F.sum(measure).alias("total_delay"), F.count(F.lit(1)).alias("n_flights"))
        .withColumn("mean_delay", F.col("total_delay") / F.col("n_flights"))
    )


def top_carriers(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` carriers with the lowest mean arrival delay, ties by carrier."""
    stats = delay_stats(flights, ["carrier"], "arr_delay")
    ranked = top_k(stats, [F.col("mean_delay").asc(), F.col("carrier").asc()], k)
    return ranked.select("carrier", "total_delay", "n_flights", "mean_delay", "rank")


def weekday_ranking(flights: DataFrame) -> DataFrame:
    """Days of the week by mean arrival delay, ties by day number; only days 1..7 count."""
    days = flights.where(F.col("day_of_week").between(1, 7))
    stats = delay_stats(days, ["day_of_week"], "arr_delay")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    ranked = top_k(stats, [F.col("mean_delay").asc(), F.col("day_of_week").asc()], 7)
    return ranked.select(
        F.element_at(names, F.col("day_of_week")).alias("weekday"),
        "day_of_week",
        "total_delay",
        "n_flights",
        "mean_delay",
        "rank",
    )


def leaderboard(flights: DataFrame, group_by: Sequence[str], member: str, measure: str, k: int = 10) -> DataFrame:
    """Per group, the ``k`` members with the lowest mean ``measure``, ties by member, ranked 1, 2, ..."""
    stats = delay_stats(flights, [*group_by, member], measure)
    board = top_k_per_group(stats, group_by, [F.col("mean_delay").asc(), F.col(member).asc()], k)
    return board.select(*group_by, member, "mean_delay", "rank")


def top_carriers_by_origin(flights: DataFrame, k: int = 10) -> DataFrame:
    """Per origin, the carriers with the lowest mean departure delay."""
    return leaderboard(flights, ["origin"], "carrier", "dep_delay", k)


def top_dests_by_origin(flights: DataFrame, k: int = 10) -> DataFrame:
    """Per origin, the destinations with the lowest mean departure delay; self-routes rank too."""
    return leaderboard(flights, ["origin"], "dest", "dep_delay", k)


def top_carriers_by_route(flights: DataFrame, k: int = 10) -> DataFrame:
    """Per directed route, the carriers with the lowest mean arrival delay."""
    return leaderboard(flights, ["origin", "dest"], "carrier", "arr_delay", k)


def route_mean_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay of every directed route: (origin, dest, n_flights, mean_delay)."""
    return delay_stats(flights, ["origin", "dest"], "arr_delay").select("origin", "dest", "n_flights", "mean_delay")


def row_counts(flights: DataFrame) -> DataFrame:
    """One row: all rows, rows not cancelled, and rows whose flag is unknown."""
    return flights.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(F.col("cancelled") == F.lit(False)).alias("n_not_cancelled"),
        F.count_if(F.col("cancelled").isNull()).alias("n_unknown_flag"),
    )
