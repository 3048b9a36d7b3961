"""OLS regression summary for models with an intercept: coefficient tests, fit statistics and residual diagnostics."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    log,
    size,
    try_divide,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from factorloom.functions import distributions
from factorloom.operators.folds import (
    FOLD_KEY,
    filter_to_training_months,
    get_training_rows,
)
from factorloom.operators.linear import (
    INTERCEPT,
    RANK_TOLERANCE,
    weighted_sum,
    with_condensed_rows,
)
from factorloom.operators.panel import PANEL_KEY
from factorloom.operators.skew import SLICE_COL, OrderedGroups
from factorloom.session import materialize

# A sum of squares below this fraction of the labels' sum of squares is treated as floating-point error.
ZERO_TOLERANCE = 1e-20
# Minimum number of residuals required by the omnibus test's approximations.
OMNIBUS_MIN_ROWS = 8

FIT_SCHEMA = "coefs array<double>, unit_variances array<double>, sse double, sst double, condition_number double"


def _fit_ols(matrix: np.ndarray) -> dict | None:
    """Regress the last column on the others, the first being the intercept. Return None if they are collinear."""
    r_factor = np.linalg.qr(matrix, mode="r")
    u, singular_values, vt = np.linalg.svd(r_factor[:-1, :-1])
    if singular_values[-1] <= RANK_TOLERANCE * singular_values[0]:
        return None
    r_inverse = (vt.T / singular_values) @ u.T
    # The last column decomposes the labels' sum of squares into the mean, each feature and the residual.
    sums_of_squares = r_factor[:, -1] ** 2
    sums_of_squares[sums_of_squares <= ZERO_TOLERANCE * sums_of_squares.sum()] = 0
    return {
        "coefs": r_inverse @ r_factor[:-1, -1],
        "unit_variances": (r_inverse**2).sum(axis=1),
        "sse": sums_of_squares[-1],
        "sst": sums_of_squares[1:].sum(),
        "condition_number": singular_values[0] / singular_values[-1],
    }


def fit_with_intercept(
    df: DataFrame, folds: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit an OLS model for each fold that has more training rows than terms and no linearly dependent terms."""
    terms = [INTERCEPT, *features]
    fit_type = StructType.fromDDL(FIT_SCHEMA)

    @arrow_udf(fit_type)
    def fit_ols_udf(r_factors: pa.Array) -> pa.Array:
        fits = [
            _fit_ols(fold.values.to_numpy().reshape(-1, len(terms) + 1))
            for fold in r_factors
        ]
        return pa.array(fits, to_arrow_type(fit_type))

    eligible_folds = folds.where(col("n_train") > len(terms))
    fits = with_condensed_rows(df, eligible_folds, features).select(
        *FOLD_KEY,
        col("n_train").alias("n"),
        (col("n_train") - len(terms)).alias("df_resid"),
        lit(terms).alias("terms"),
        fit_ols_udf("condensed").alias("fit"),
    )
    return materialize(fits).where(isnotnull("fit")).select("*", "fit.*").drop("fit")


def compute_term_inference(fits: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Return the coefficient, standard error, t-test and confidence interval for each fit and term."""
    term_cols = inline(arrays_zip("terms", "coefs", "unit_variances")).alias(
        "term", "coef", "unit_variance"
    )
    terms = (
        distributions.with_t_critical(fits, col("df_resid"), confidence)
        .select(*FOLD_KEY, "sse", "df_resid", "t_critical", term_cols)
        .withColumn("std_err", expr("sqrt(unit_variance * sse / df_resid)"))
        .withColumn("t_stat", try_divide("coef", "std_err"))
        .withColumn("p_value", distributions.t_p_value(col("t_stat"), col("df_resid")))
        .withColumn("ci_low", expr("coef - t_critical * std_err"))
        .withColumn("ci_high", expr("coef + t_critical * std_err"))
    )
    return terms.select(
        *FOLD_KEY, "term", "coef", "std_err", "t_stat", "p_value", "ci_low", "ci_high"
    )


def format_coefficient_table(terms: DataFrame) -> DataFrame:
    """Format the output of ``compute_term_inference`` for reporting.

    Drops the intercept, adds the confidence interval half-width and rounds p-values to four decimal places.
    """
    return terms.where(col("term") != INTERCEPT).selectExpr(
        *FOLD_KEY,
        "term as varname",
        "coef",
        "coef - ci_low as ci_err",
        "bround(p_value, 4) as pvalue",
    )


def compute_fit_statistics(fits: DataFrame) -> DataFrame:
    """Compute goodness-of-fit statistics per fit. Those undefined for a perfect fit or a constant label are null."""
    n, k = col("n"), size("terms")
    df_model = col("df_model")
    df_resid = col("df_resid")
    f_stat = expr("try_divide((sst - sse) * df_resid, sse * df_model)")
    r2 = 1 - try_divide("sse", "sst")
    log_likelihood = -n / 2 * (log(2 * math.pi * col("sse") / n) + 1)
    return fits.withColumn("df_model", k - 1).select(
        *FOLD_KEY,
        n,
        df_model,
        df_resid,
        r2.alias("r2"),
        (1 - (1 - r2) * (n - 1) / df_resid).alias("adj_r2"),
        f_stat.alias("f_stat"),
        distributions.f_p_value(f_stat, df_model, df_resid).alias("f_p_value"),
        log_likelihood.alias("log_likelihood"),
        (2 * k - 2 * log_likelihood).alias("aic"),
        (k * log(n) - 2 * log_likelihood).alias("bic"),
        "condition_number",
    )


def _aggregate_residuals(
    df: DataFrame, fits: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each fit's residual moments ``m2`` to ``m4`` and sum of squared successive differences (``steps``).

    Rows are sorted and lagged once, before they are replicated across folds. Differences across month and slice
    boundaries are added using the first and last residual of each slice.
    """
    value_cols = [*features, "label"]
    train_df = filter_to_training_months(df, fits).select(*PANEL_KEY, *value_cols)
    month_groups = OrderedGroups.of(train_df, ["month_end"], ["security_id"])
    lag_cols = {
        f"previous_{name}": lag(name).over(month_groups.slice_window)
        for name in value_cols
    }
    is_last_row = lead("label").over(month_groups.slice_window).isNull()
    lagged_df = month_groups.sliced_rows.withColumns(
        lag_cols | {"at_end": is_last_row, INTERCEPT: lit(1.0)}
    )
    previous_terms = [INTERCEPT, *[f"previous_{name}" for name in features]]
    residuals = get_training_rows(
        lagged_df, fits.select(*FOLD_KEY, "coefs")
    ).withColumns(
        {
            "e": col("label") - weighted_sum([INTERCEPT, *features]),
            "previous_e": col("previous_label") - weighted_sum(previous_terms),
        }
    )
    slice_stats = residuals.groupBy(*FOLD_KEY, "month_end", SLICE_COL).agg(
        count("*").alias("n"),
        expr("sum(e * e) as m2"),
        expr("sum(e * e * e) as m3"),
        expr("sum(e * e * e * e) as m4"),
        expr("sum((e - previous_e) * (e - previous_e)) as steps"),
        expr("max(e) filter (where previous_e is null) as first_e"),
        expr("max(e) filter (where at_end) as last_e"),
    )
    boundary_diff = col("first_e") - lag("last_e").over(
        Window.partitionBy(*FOLD_KEY).orderBy("month_end", SLICE_COL)
    )
    adjusted_stats = slice_stats.withColumn(
        "steps", zeroifnull("steps") + zeroifnull(boundary_diff**2)
    )
    # With an intercept the residuals have zero mean, so their raw moments equal their central moments.
    moments = [(F.sum(name) / F.sum("n")).alias(name) for name in ("m2", "m3", "m4")]
    return adjusted_stats.groupBy(*FOLD_KEY).agg(
        *moments, F.sum("steps").alias("steps")
    )


def compute_residual_diagnostics(
    df: DataFrame, fits: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Test each fit's training residuals for normality and serial correlation (ordered by month and security).

    The statistics are null for a perfect fit, since all its residuals are zero.
    """
    residual_stats = _aggregate_residuals(df, fits.where("sse > 0"), features)
    diagnostics = fits.join(residual_stats, list(FOLD_KEY), "left").selectExpr(
        *FOLD_KEY,
        "n",
        f"if(n >= {OMNIBUS_MIN_ROWS}, double(n), null) as n_testable",
        "try_divide(m3, pow(m2, 1.5)) as skew",
        "try_divide(m4, m2 * m2) as kurtosis",
        "try_divide(steps, n * m2) as durbin_watson",
    )
    n = col("n_testable")
    skew = col("skew")
    kurtosis = col("kurtosis")
    jarque_bera = col("n") / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    omnibus = (
        distributions.skewness_z_score(skew, n) ** 2
        + distributions.kurtosis_z_score(kurtosis, n) ** 2
    )
    return diagnostics.withColumns(
        {"jarque_bera": jarque_bera, "omnibus": omnibus}
    ).select(
        *FOLD_KEY,
        "n",
        "skew",
        "kurtosis",
        "jarque_bera",
        distributions.chi2_two_df_p_value(col("jarque_bera")).alias("jb_p_value"),
        "omnibus",
        distributions.chi2_two_df_p_value(col("omnibus")).alias("omnibus_p_value"),
        "durbin_watson",
    )
