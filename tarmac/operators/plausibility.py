"""Could a power law have made these values? A test by synthetic sets (Clauset, Shalizi and Newman, 2009).

Each synthetic set is as large as the real one. Its tail comes from the fitted power law and the rest from the real
values below the tail. Every set is fitted anew, and the share of sets that lie at least as far from their own fit
as the real values from theirs tells how plausible the power law is.

Drawn values depend only on their number and the seed, so all sets are drawn in parallel and a lost task draws the
same ones again. The sets are fitted as groups of one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.distribution import fit_power_law
from tarmac.operators.ordering import running_totals

SETS = 2500
RESULT = "xmin bigint, n_tail bigint, alpha double, ks double, n_sets bigint, p_value double"


def uniform(number: Column, seed: int) -> Column:
    """A number from 0 up to 1 that depends on ``number`` and ``seed`` alone."""
    return F.shiftrightunsigned(F.xxhash64(number, F.lit(seed)), 11) / float(1 << 53)


def synthetic_sets(df: DataFrame, col: str, fit, n_sets: int, seed: int = 0) -> DataFrame:
    """``n_sets`` sets (``set``, ``x``) as large as the positive values of ``col``, drawn from their power-law ``fit``."""
    values = df.where(F.col(col) > 0).select(F.col(col).cast("double").alias("x"))
    n = values.count()
    body = running_totals(values.where(F.col("x") < fit.xmin), [F.col("x").asc()], position="at").withColumnRenamed("x", "low")
    draws = df.sparkSession.range(n_sets * n).select(
        F.floor(F.col("id") / n).alias("set"),
        (uniform(F.col("id"), seed) < fit.n_tail / n).alias("tail"),
        uniform(F.col("id"), seed + 1).alias("u"),
    )
    tail = fit.xmin * F.pow(1 - F.col("u"), F.lit(-1 / (fit.alpha - 1)))
    at = F.when(~F.col("tail"), F.floor(F.col("u") * (n - fit.n_tail)) + 1)
    return draws.withColumn("at", at).join(body, "at", "left").select("set", F.when(F.col("tail"), tail).otherwise(F.col("low")).alias("x"))


def power_law_plausibility(df: DataFrame, col: str, n_sets: int = SETS, seed: int = 0) -> DataFrame:
    """One row: the power-law fit of ``col``, ``n_sets`` and the ``p_value``; small values speak against the power law.

    With 2,500 sets the standard error of the p-value is 0.01 at most. No row if there are fewer than two distinct
    values.
    """
    spark = df.sparkSession
    fit = fit_power_law(df, col).first()
    if fit is None:
        return spark.createDataFrame([], RESULT)
    fits = fit_power_law(synthetic_sets(df, col, fit, n_sets, seed), "x", ["set"], value_type="double")
    # A set whose values are all equal has no fit and lies on its own.
    far = fits.agg((F.count_if(F.col("ks") >= fit.ks) / n_sets).alias("p_value"))
    return far.select(
        *[F.lit(fit[c]).cast(kind).alias(c) for c, kind in (("xmin", "bigint"), ("n_tail", "bigint"), ("alpha", "double"), ("ks", "double"))],
        F.lit(n_sets).cast("bigint").alias("n_sets"), "p_value",
    )
