"""Reports over flights: percentiles, delay prediction, consolidation and the power-law test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np

from tarmac.operators import plausibility, prediction, reliability
from tarmac.plans import ingest, reports
from tarmac.session import latest_location
from tarmac.sources.ontime import FLIGHT_COLUMNS, FLIGHT_SCHEMA


def test_exact_percentiles_are_values_that_occur(spark):
    rng = random.Random(3)
    values = {key: sorted(rng.choice((-3.0, 0.0, 7.5, 60.0, 1e6)) for _ in range(n)) for key, n in (("a", 1), ("b", 10), ("c", 999))}
    counts = [(key, value, n) for key, some in values.items() for value, n in Counter(some).items()] + [("d", None, 4)]
    table = spark.createDataFrame(counts, "key string, value double, n long")
    found = reliability.exact_percentiles(table, ["key"], "value", "n", {"low": 1, "mid": 50, "high": 90, "top": 100})
    rank = lambda some, percent: some[-(-len(some) * percent // 100) - 1]
    assert {tuple(r) for r in found.collect()} == {(k, *(rank(v, p) for p in (1, 50, 90, 100))) for k, v in values.items()}


def test_trend_needs_the_month_directly_before(spark):
    days = [(2007, 11, 10.0), (2007, 12, 14.0), (2008, 1, 11.0), (2008, 3, 1.0)]
    rows = [(dt.date(y, m, 5), 1, "C", "1", "X", "Y", 900, 0.0, delay, False) for y, m, delay in days]
    found = reliability.route_delay_trend(spark.createDataFrame(rows, FLIGHT_SCHEMA)).orderBy("year", "month").collect()
    assert [r.change for r in found] == [None, 4.0, -3.0, None]


def test_prediction_is_no_worse_than_the_baseline_and_is_saved(spark, data_root):
    scored = reports.predict_arrival_delay(spark, f"{data_root}/sf0.01").toPandas()
    flights = reports._flights(spark, f"{data_root}/sf0.01")
    past = prediction.measured(flights.where("flight_date < date'2008-04-01'")).toPandas()
    assert len(scored) == prediction.measured(flights.where("flight_date >= date'2008-04-01'")).count() > 0
    baseline = scored.dep_delay + (past.arr_delay - past.dep_delay).mean()
    error = lambda predicted: ((scored.arr_delay - predicted) ** 2).mean()
    # These flights gain or lose time at random, so there is nothing to learn beyond the baseline.
    assert error(scored.predicted_delay) <= 1.01 * error(baseline)
    model = prediction.load_delay_model(spark, latest_location(spark, "arrival_delay_model"))
    assert {"intercept", "slope", "route", "carrier", "hour"} == {r.feature for r in model.select("feature").distinct().collect()}


def test_prediction_learns_route_effects_and_keeps_odd_flights(spark):
    day = dt.date(2008, 1, 1)
    row = lambda carrier, origin, hour, dep, arr: (day, 1, carrier, "1", origin, "Z", hour, dep, arr, False)
    past = [row("C", "LATE" if i % 2 else "SOON", 900, float(i % 7), i % 7 + (30.0 if i % 2 else 0.0)) for i in range(200)]
    model = prediction.fit_delay_model(spark.createDataFrame(past, FLIGHT_SCHEMA))
    asked = [row("C", "LATE", 900, 5.0, 0.0), row("C", "SOON", 900, 5.0, 0.0), row(None, "NEW", None, 5.0, None)]
    answers = prediction.predicted_delays(spark.createDataFrame(asked, FLIGHT_SCHEMA), model)
    late, new, soon = (r.predicted_delay for r in answers.orderBy("origin").collect())
    assert abs(late - 35) < 1 and abs(soon - 5) < 1 and abs(new - 20) < 2
    nothing = prediction.fit_delay_model(spark.createDataFrame([], FLIGHT_SCHEMA))
    assert prediction.predicted_delays(spark.createDataFrame(asked, FLIGHT_SCHEMA), nothing).isEmpty()


def test_consolidation_counts_every_report_once(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data = f"{data_root}/{folder}"
        found = reports.consolidate_flight_sources(spark, data).collect()
        want: dict = {}
        jobs = (ingest.ingest_ontime_files, ingest.ingest_ontime_archives, ingest.decode_feed_records)
        for source, job in enumerate(jobs):
            for row in job(spark, data).select(*FLIGHT_COLUMNS).collect():
                want.setdefault(tuple(row), [0, 0, 0])[source] += 1
        assert len(found) == len(want)
        assert {tuple(r[:-3]): list(r[-3:]) for r in found} == want


def synthetic_ks(values: np.ndarray) -> tuple[float, float, int, float]:
    """The best power-law fit of some values by trying every start of the tail: ks, xmin, tail size, alpha."""
    values = np.sort(values)
    best = (np.inf, 0.0, 0, 0.0)
    for xmin in np.unique(values)[:-1]:
        tail = values[values >= xmin]
        alpha = 1 + len(tail) / np.log(tail / xmin).sum()
        points, first = np.unique(tail, return_index=True)
        ks = np.abs((len(tail) - first) / len(tail) - (points / xmin) ** (1 - alpha)).max()
        best = min(best, (ks, xmin, len(tail), alpha))
    return best


def test_plausibility_equals_plain_simulation(spark):
    rng = np.random.default_rng(1)
    power, flat = np.floor(20 * (1 - rng.random(60)) ** (-1 / 1.4)).astype(int), rng.integers(50, 100, 60)
    for values in (power, flat):
        table = spark.createDataFrame([(int(v),) for v in values] + [(0,), (None,)], "n int")
        found = plausibility.power_law_plausibility(table, "n", n_sets=600).first()
        ks, xmin, n_tail, alpha = synthetic_ks(values.astype(float))
        assert (found.xmin, found.n_tail, found.n_sets) == (xmin, n_tail, 600)
        assert abs(found.ks - ks) < 1e-9 and abs(found.alpha - alpha) < 1e-9
        body, n = values[values < xmin], len(values)
        drawn = np.where(rng.random((600, n)) < n_tail / n, xmin * (1 - rng.random((600, n))) ** (-1 / (alpha - 1)),
                         rng.choice(body, (600, n)) if len(body) else 0)
        plain = np.mean([synthetic_ks(one)[0] >= ks for one in drawn])
        assert abs(found.p_value - plain) < 0.08
    again = plausibility.power_law_plausibility(table, "n", n_sets=600).first()
    assert again == found
    assert plausibility.power_law_plausibility(table.where("n is null"), "n").isEmpty()
