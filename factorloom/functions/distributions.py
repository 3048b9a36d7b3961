"""Tail probabilities and quantiles for significance tests, evaluated in the JVM.

Spark SQL has no incomplete beta function, so it is called from the Commons Math library that
ships with Spark. These expressions are meant for aggregated rows: one per fit or series.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asinh,
    cbrt,
    col,
    exp,
    lit,
    log,
    log1p,
    sqrt,
    transform,
    try_divide,
    try_reflect,
    when,
)

# P-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-12
# Enough iterations for full precision with one degree of freedom (the slowest case) at 99.9% confidence.
NEWTON_STEPS = 12


def _call_beta_method(method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = try_reflect(
        lit("org.apache.commons.math3.special.Beta"), lit(method), *double_args
    )
    return when(double_args[0].isNotNull(), result.cast("double"))


def _f_upper_tail(statistic: Column, df_model: Column, df_resid: Column) -> Column:
    x = try_divide(df_resid, df_resid + df_model * statistic)
    return _call_beta_method("regularizedBeta", x, df_resid / 2, df_model / 2)


def _zero_if_tiny(p: Column) -> Column:
    """Replace values below ``MIN_P_VALUE`` with 0. Wrapping ``p`` in an array avoids evaluating it twice."""
    return transform(
        array(p), lambda value: when(value < MIN_P_VALUE, 0.0).otherwise(value)
    )[0]


def f_p_value(statistic: Column, df_model: Column, df_resid: Column) -> Column:
    """Return the upper-tail p-value of the F distribution."""
    return _zero_if_tiny(_f_upper_tail(statistic, df_model, df_resid))


def t_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of Student's t distribution."""
    return f_p_value(statistic * statistic, lit(1), dof)


def chi2_two_df_p_value(statistic: Column) -> Column:
    """Return the upper-tail p-value of the chi-squared distribution with two degrees of freedom."""
    return _zero_if_tiny(exp(-statistic / 2))


def with_t_critical(stats_df: DataFrame, dof: Column, confidence: float) -> DataFrame:
    """Add ``t_critical``, the half-width of a confidence interval in standard errors.

    Newton's method starts below the root, where the convex tail makes it converge monotonically.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    log_scale = _call_beta_method("logBeta", dof / 2, lit(0.5)) + log(dof) / 2
    stats_df = stats_df.withColumns(
        {"t_critical": z + (z**3 + z) / (4.0 * dof), "_log_scale": log_scale}
    )
    t = col("t_critical")
    density = exp(-(dof + 1) / 2 * log1p(t * t / dof) - col("_log_scale"))
    next_t = t + (_f_upper_tail(t * t, lit(1), dof) - (1 - confidence)) / (2 * density)
    for _ in range(NEWTON_STEPS):
        stats_df = stats_df.withColumn("t_critical", next_t)
    return stats_df.drop("_log_scale")


def skewness_z_score(skew: Column, n: Column) -> Column:
    """Return the z-score of a sample skewness (D'Agostino, 1970). ``n`` must be a double of at least 8."""
    scaled = skew * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = sqrt(2 * (beta2 - 1)) - 1
    return asinh(scaled * sqrt((w_squared - 1) / 2)) / sqrt(log(w_squared) / 2)


def kurtosis_z_score(kurtosis: Column, n: Column) -> Column:
    """Return the z-score of a sample kurtosis (Anscombe and Glynn, 1983). ``n`` must be a double of at least 8."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / sqrt(variance)
    sqrt_beta1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + sqrt(1 + 4 / sqrt_beta1**2))
    cube_root = cbrt(
        try_divide(1 - 2 / shape, 1 + standardized * sqrt(2 / (shape - 4)))
    )
    return (1 - 2 / (9 * shape) - cube_root) / sqrt(2 / (9 * shape))
