"""How likely delays are to break a change of planes, by airport and length of the planned layover."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.delays import flown

DAY = 24 * 60
#: Layovers in minutes: the shortest, the first that is too long, and the width of a class.
SHORTEST, TOO_LONG, CLASS = 30, 180, 30
CLASSES = (TOO_LONG - SHORTEST) // CLASS
#: Connections are counted per day and group of airports: a task per airport and day would have too little to do.
AIRPORT_GROUPS = 8


def minute_of_day(hhmm: str) -> Column:
    """The minute of an ``hhmm`` clock time from 0 to 2359; null for other numbers, such as 1260."""
    time = F.col(hhmm)
    return F.when(time.between(0, 2359) & (time % 100 < 60), F.floor(time / 100) * 60 + time % 100)


def connections_of_a_day(flights: pd.DataFrame) -> pd.DataFrame:
    """Counts the connections to one day's departures: ``flights`` (via, lands, at, delay, n) hold them and the arrivals.

    Departures are sorted by scheduled minute and actual time, with running counts. How many of a minute leave before
    an arrival is then the difference of two places, so an arrival costs one search for each minute with departures
    that it connects to, however many flights there are.
    """
    flights = flights.sort_values(["via", "at"])
    airport, names = pd.factorize(flights["via"])
    at, lands, n = (flights[c].to_numpy() for c in ("at", "lands", "n"))
    actual = at + flights["delay"].to_numpy()
    # The minutes of all airports in one row, too far apart to connect.
    place = airport * (4 * DAY) + at - at.min()
    minutes, minute = np.unique(place[~lands], return_inverse=True)
    times, time = np.unique(actual[~lands], return_inverse=True)
    keys = minute * (len(times) + 1) + time
    order = np.argsort(keys)
    keys, before = keys[order], np.concatenate([[0], np.cumsum(n[~lands][order])])
    begin = before[np.searchsorted(keys, np.arange(len(minutes) + 1) * (len(times) + 1))]

    place, airport, n, earlier = place[lands], airport[lands], n[lands], np.searchsorted(times, actual[lands])
    following, end = np.searchsorted(minutes, place + SHORTEST), np.searchsorted(minutes, place + TOO_LONG)
    found = np.zeros((2, len(names) * CLASSES), np.int64)
    while (some := np.flatnonzero(following < end)).size:
        m = following[some]
        left = before[np.searchsorted(keys, m * (len(times) + 1) + earlier[some])] - begin[m]
        row = airport[some] * CLASSES + (minutes[m] - place[some] - SHORTEST) // CLASS
        np.add.at(found[0], row, n[some] * (begin[m + 1] - begin[m]))
        np.add.at(found[1], row, n[some] * left)
        following[some] += 1
    kept = np.flatnonzero(found[0])
    return pd.DataFrame({"via": names[kept // CLASSES], "layover": SHORTEST + kept % CLASSES * CLASS,
                         "n_connections": found[0][kept], "n_missed": found[1][kept]})


def missed_connections(flights: DataFrame) -> DataFrame:
    """(via, layover, n_connections, n_missed, missed_share) over all changes of planes within and across days.

    ``flights`` also have ``crs_arr_time``. A flight into an airport connects to every flight that is scheduled to
    leave it 30 to 179 minutes after the first one's scheduled arrival, which is a day later if its clock time is
    earlier than the departure's. The connection is missed if the second flight leaves before the first arrives.

    Flights with the same airport, scheduled minute and delay are counted first. Arrivals then meet the departures of
    the days that they connect to, and the work per arrival is bounded: see ``connections_of_a_day``.
    """
    dated = flown(flights).where(F.col("flight_date").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull())
    leaves, lands = minute_of_day("crs_dep_time"), minute_of_day("crs_arr_time")
    midnight = F.unix_date("flight_date") * DAY
    next_day = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), DAY).otherwise(0)

    event = lambda via, planned, delay, lands: F.struct(
        F.col(via).alias("via"), planned.cast("long").alias("at"), F.col(delay).alias("delay"), F.lit(lands).alias("lands"))
    landing = event("dest", F.when(leaves.isNotNull(), midnight + lands + next_day), "arr_delay", True)
    events = dated.select(F.inline(F.array(landing, event("origin", midnight + leaves, "dep_delay", False)))).dropna()
    counted = events.groupBy("via", "at", "delay", "lands").agg(F.count(F.lit(1)).alias("n"))
    day = lambda minute: F.floor(minute / DAY)
    reach = F.sequence(day(F.col("at") + SHORTEST), day(F.col("at") + TOO_LONG - 1))
    both = counted.withColumn("day", F.explode(F.when(F.col("lands"), reach).otherwise(F.array(day(F.col("at"))))))
    return (
        both.groupBy("day", F.pmod(F.xxhash64("via"), F.lit(AIRPORT_GROUPS)).alias("airports"))
        .applyInPandas(connections_of_a_day, "via string, layover int, n_connections long, n_missed long")
        .groupBy("via", "layover")
        .agg(F.sum("n_connections").alias("n_connections"), F.sum("n_missed").alias("n_missed"))
        .withColumn("missed_share", F.col("n_missed") / F.col("n_connections"))
    )
