"""Unit tests for date, numeric parsing and statistical column expressions."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, lit

from factorloom.functions import dates, distributions, values
from tests import brute_force


def evaluate_expression(spark, expression, inputs, data_type="string"):
    df = spark.range(1).select(
        explode(array(*[lit(x).cast(data_type) for x in inputs])).alias("x")
    )
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def test_date_parsing_requires_valid_date_and_supported_format(spark):
    valid = {
        "2004-02-29": date(2004, 2, 29),
        "1/5/2004": date(2004, 1, 5),
        "01/30/1500": date(1500, 1, 30),
    }
    invalid = [
        "2003-02-29",
        "2004-2-9",
        "13/1/2004",
        "1/5/04",
        "2004-01-31\n",
        "0000-01-01",
        "2004",
        "",
        None,
    ]
    assert evaluate_expression(spark, dates.parse_day, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)
    compact = ["20040130", "20040230", " 20040130", "200401301"]
    assert evaluate_expression(spark, dates.parse_compact_day, compact) == [
        date(2004, 1, 30),
        None,
        None,
        None,
    ]


def test_advancing_from_mid_month_counts_current_month_end_as_first_step(spark):
    start_dates = ["2002-12-31", "2004-09-30", "2004-09-15"]
    actual = evaluate_expression(
        spark, lambda day: dates.advance_month_ends(day, 2), start_dates, "date"
    )
    assert actual == [date(2003, 2, 28), date(2004, 11, 30), date(2004, 10, 31)]


def test_parse_decimal_accepts_only_decimal_strings(spark):
    valid = {" 1.5 ": 1.5, "-.5e1": -5.0, "+7.": 7.0, "00E000": 0.0}
    invalid = ["1d", "0x1p3", "NaN", "inf", "1.2%", "--", ".", "1e", "١", "1\n", ""]
    assert evaluate_expression(spark, values.parse_decimal, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


@pytest.mark.parametrize("df", [1, 2, 10, 500])
def test_tail_probabilities_match_numerical_integration(spark, df):
    statistics = [0.0, 0.3, 2.0, 6.0, 40.0]
    actual = evaluate_expression(
        spark,
        lambda t: distributions.t_p_value(-t, lit(df)),
        [*statistics, None],
        "double",
    )
    expected = [brute_force.f_survival_function(t * t, 1, df) for t in statistics]
    assert (
        actual[:-1] == pytest.approx(expected, rel=1e-9, abs=0) and actual[-1] is None
    )
    actual = evaluate_expression(
        spark,
        lambda f: distributions.f_p_value(f, lit(7), lit(df)),
        statistics,
        "double",
    )
    assert actual == pytest.approx(
        [brute_force.f_survival_function(f, 7, df) for f in statistics], rel=1e-9, abs=0
    )


@pytest.mark.parametrize(
    "confidence, df, expected",
    [
        (0.95, 1, 12.7062047362),
        (0.95, 10, 2.2281388520),
        (0.95, 10**9, 1.9599639869),
        (0.999, 1, 636.61924877),
    ],
)
def test_critical_values_match_published_tables(spark, confidence, df, expected):
    row = distributions.with_t_critical(spark.range(1), lit(df), confidence).first()
    assert row.t_critical == pytest.approx(expected, rel=1e-7)


def test_normality_scores_are_standard_normal_on_normal_samples(spark):
    samples = np.random.default_rng(1).normal(size=(20000, 30))
    z = (samples - samples.mean(axis=1, keepdims=True)) / samples.std(
        axis=1, keepdims=True
    )
    moments = spark.createDataFrame(
        np.column_stack([(z**3).mean(axis=1), (z**4).mean(axis=1)]), ["s", "k"]
    )
    n = lit(30.0)
    skew, kurtosis = moments["s"], moments["k"]
    scores = moments.select(
        distributions.skewness_z_score(skew, n),
        distributions.kurtosis_z_score(kurtosis, n),
    )
    scores = np.array(scores.collect())
    assert scores.mean(axis=0) == pytest.approx([0, 0], abs=0.03)
    assert scores.std(axis=0) == pytest.approx([1, 1], abs=0.02)
    assert ((scores**2).sum(axis=1) > -2 * math.log(0.05)).mean() == pytest.approx(
        0.05, abs=0.012
    )
