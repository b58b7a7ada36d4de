"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import tempfile

from tarmac.operators import delays
from tarmac.sources.ontime import clean_flights, in_year_files


def explain(df, mode: str = "formatted") -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode))


def raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/ontime.parquet")


def test_leaderboards_limit_each_group_before_the_shuffle(spark, data_root):
    plan = explain(delays.top_carriers_by_route(clean_flights(raw(spark, data_root))))
    assert plan.count("WindowGroupLimit") >= 2


def test_year_files_filter_reaches_the_scan(spark, data_root):
    plan = explain(clean_flights(in_year_files(raw(spark, data_root), 2008)))
    assert "StringContains(source_file,ontime_2008_)" in plan


def test_aggregates_combine_before_the_shuffle(spark, data_root):
    plan = explain(delays.route_mean_delay(clean_flights(raw(spark, data_root))), "simple")
    assert "partial_sum" in plan and "partial_count" in plan
