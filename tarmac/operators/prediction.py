"""Arrival delay predicted at departure, from aggregates of past flights.

A flight is expected to arrive as late as a straight line through past departure delays says, plus what its
route, carrier and hour of departure have added to that so far. The line needs five sums. Each addition is a mean
of what the parts before it left unexplained, drawn towards zero where there are few flights or where the groups
hardly differ: by the ratio of the variance within the groups to that between them (one-way random effects).

All of it is fitted on sums per route, carrier and hour. The model is a small table, so it can be saved and used
by a later job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.delays import flown
from tarmac.session import shared_root

MODEL_SCHEMA = "feature string, value string, effect double"


def features() -> dict[str, Column]:
    """What a prediction depends on besides the departure delay, as text per feature."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return {
        "route": F.to_json(F.array(text("origin"), text("dest"))),
        "carrier": text("carrier"),
        "hour": F.coalesce(F.floor(F.col("crs_dep_time") / 100).cast("string"), F.lit("")),
    }


def measured(flights: DataFrame) -> DataFrame:
    """The flights that count: flown, dated, with both delays."""
    return flown(flights).where("flight_date is not null and dep_delay is not null and arr_delay is not null")


def straight_line(cells: DataFrame) -> tuple[float, float, float] | None:
    """Intercept, slope and remaining variance of arrival delay by departure delay; None without flights."""
    n, x, y, xx, xy, yy = cells.agg(*[F.sum(c) for c in ("n", "x", "y", "xx", "xy", "yy")]).first()
    if not n:
        return None
    spread = xx - x * x / n
    slope = (xy - x * y / n) / spread if spread > 0 else 1.0
    left = (yy - y * y / n) - slope * (xy - x * y / n) if spread > 0 else yy - 2 * xy + xx - (y - x) ** 2 / n
    return (y - slope * x) / n, slope, max(left, 0.0) / n


def group_effects(cells: DataFrame, feature: str, variance: float) -> DataFrame:
    """What each value of ``feature`` adds to the delay left over so far: ``value``, ``effect``."""
    groups = cells.groupBy(F.col(feature).alias("value")).agg(F.sum("n").alias("n"), F.sum("left").alias("left"))
    total, left, k, squares, between = groups.agg(
        F.sum("n"), F.sum("left"), F.count(F.lit(1)), F.sum(F.col("n") * F.col("n")), F.sum(F.col("left") * F.col("left") / F.col("n"))
    ).first()
    room = total - squares / total
    differing = (between - left * left / total - (k - 1) * variance) / room if room > 0 else 0.0
    if differing <= 0:
        return groups.select("value", F.lit(0.0).alias("effect"))
    return groups.select("value", (F.col("left") / (F.col("n") + variance / differing)).alias("effect"))


def fit_delay_model(flights: DataFrame) -> DataFrame:
    """The model fitted on past flights: ``feature``, ``value``, ``effect``; empty if no flight counts."""
    spark = flights.sparkSession
    shared_root(spark)
    past = measured(flights).select(*[c.alias(name) for name, c in features().items()], F.col("dep_delay").alias("x"), F.col("arr_delay").alias("y"))
    sums = {"x": F.col("x"), "y": F.col("y"), "xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y"), "yy": F.col("y") * F.col("y")}
    cells = past.groupBy(*features()).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(name) for name, c in sums.items()]).checkpoint()
    line = straight_line(cells)
    if line is None:
        return spark.createDataFrame([], MODEL_SCHEMA)
    intercept, slope, variance = line
    model = spark.createDataFrame([("intercept", "", float(intercept)), ("slope", "", float(slope))], MODEL_SCHEMA)
    cells = cells.withColumn("left", F.col("y") - intercept * F.col("n") - slope * F.col("x"))
    for feature in features():
        effects = group_effects(cells, feature, variance).checkpoint()
        model = model.union(effects.select(F.lit(feature), "value", "effect"))
        cells = cells.join(effects.withColumnRenamed("value", feature), feature)
        cells = cells.withColumn("left", F.col("left") - F.col("n") * F.col("effect")).drop("effect")
    return model


def save_delay_model(model: DataFrame, path: str) -> None:
    """Saves a model; one saved there before is replaced."""
    model.write.mode("overwrite").parquet(path)


def load_delay_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def predicted_delays(flights: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``predicted_delay`` to flights with a known departure delay; a value new to the model adds nothing.

    An empty model predicts nothing: the result is empty.
    """
    line = {row.feature: row.effect for row in model.where(F.col("feature").isin("intercept", "slope")).collect()}
    if not line:
        return flights.withColumn("predicted_delay", F.lit(None).cast("double")).limit(0)
    found = flights.withColumns({f"_{name}": c for name, c in features().items()})
    for name in features():
        effects = model.where(F.col("feature") == name).select(F.col("value").alias(f"_{name}"), F.col("effect").alias(f"_{name}_adds"))
        found = found.join(effects, f"_{name}", "left")
    adds = sum((F.coalesce(f"_{name}_adds", F.lit(0.0)) for name in features()), F.lit(line["intercept"]))
    return found.select(*flights.columns, (adds + line["slope"] * F.col("dep_delay")).alias("predicted_delay"))
