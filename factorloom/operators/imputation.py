"""K-nearest-neighbour imputation: fill missing features from the nearest rows that have them (donors)."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    sha1,
    size,
    struct,
    to_json,
    try_divide,
    unhex,
    zip_with,
)

from factorloom.functions.dates import month_index
from factorloom.functions.values import (
    all_not_null,
    name_array,
    number_array,
    sum_terms,
)
from factorloom.operators.donor_search import (
    GAP_KEY,
    Approximation,
    DonorIndex,
    DonorSearch,
)
from factorloom.operators.panel import PANEL_KEY
from factorloom.operators.skew import join_skew_aware, top_per_group
from factorloom.session import run_concurrently, materialize

# Default number of donors used to impute each missing value.
N_DONORS = 2
DEFAULT_APPROXIMATION = Approximation()


def _collect_pool_stats(df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect the row count, missing value count and feature means of each pool (the whole panel or one month)."""
    stats_df = df.groupBy("pool").agg(
        count("*").alias("n_rows"),
        sum_terms(f"count(*) - count(`{name}`)" for name in features).alias("n_cells"),
        expr(f"array({', '.join(f'avg(`{name}`)' for name in features)})").alias(
            "means"
        ),
    )
    return stats_df.collect()


def _lookup_pool_means(pool_stats: list[Row]) -> Column:
    """Look up the feature means of each row's pool in a literal map."""
    means_json = json.dumps({row.pool: row.means for row in pool_stats})
    return from_json(lit(means_json), "map<string, array<double>>")[
        col("pool").cast("string")
    ]


def _get_distinct_query_points(incomplete_df: DataFrame) -> DataFrame:
    """Return deduplicated rows that have a non-null feature to compare and a missing one that a donor can supply."""
    n_observed, n_mean_filled = (
        size(array_compact(name)) for name in ("point", "typical")
    )
    imputable_df = incomplete_df.withColumn("n_gaps", n_mean_filled - n_observed).where(
        (n_observed > 0) & (col("n_gaps") > 0)
    )
    return top_per_group(imputable_df, ["probe"], PANEL_KEY, 1).drop("rank", *PANEL_KEY)


def _explode_missing_cells(incomplete_df: DataFrame) -> DataFrame:
    """Return one row per null feature value, with the feature's index as ``wanted`` and its ``mean``."""
    missing_df = incomplete_df.select(
        "*", posexplode("point").alias("wanted", "value")
    ).where(isnull("value"))
    return missing_df.select(
        *PANEL_KEY, *GAP_KEY, get("typical", "wanted").alias("mean")
    )


def _inverse_distance_weighted_mean() -> Column:
    """Compute the inverse-distance-weighted mean of ``donors``. Donors at distance 0, if any, share all the weight."""
    weight = (
        "if(donors[0].distance = 0, double(d.distance = 0), try_divide(1, d.distance))"
    )
    weighted_sum = expr(f"aggregate(donors, 0d, (sum, d) -> sum + d.value * {weight})")
    return try_divide(
        weighted_sum, expr(f"aggregate(donors, 0d, (sum, d) -> sum + {weight})")
    )


def find_nearest_donors(
    rows: DataFrame,
    features: Sequence[str],
    within_month: bool = False,
    k: int = N_DONORS,
    approximation: Approximation | None = None,
    donors: DataFrame | None = None,
    effort: Accumulator | None = None,
) -> DataFrame:
    """Return one row per missing value in a panel, with its key, ``feature``, ``donors`` and ``filled`` value.

    A donor must have the missing feature and share another non-null feature with the row being imputed. Ties are
    broken by the smaller key. Values without a donor fall back to the feature mean. ``within_month`` restricts
    both donors and means to the same month, to avoid look-ahead bias.

    The search is exact at any data size unless ``approximation`` is given. Donors and means come from ``donors``,
    which defaults to ``rows``. Both DataFrames are scanned several times and should be cheap to read.
    The optional ``effort`` accumulator counts distance computations.
    """
    # A literal for the single pool would be constant-folded, leaving joins on it without a join key.
    pool = month_index("month_end") * int(within_month)
    search_cols = {"pool": pool.cast("long"), "point": number_array(features)}
    query_df = rows.withColumns(search_cols)
    donor_df = (rows if donors is None else donors).withColumns(search_cols)
    donor_stats = _collect_pool_stats(donor_df, features)
    query_stats = (
        donor_stats if donors is None else _collect_pool_stats(query_df, features)
    )
    mean_filled = zip_with(
        "point",
        _lookup_pool_means(donor_stats),
        lambda value, mean: coalesce(value, mean),
    ).alias("typical")
    query_hash = unhex(sha1(to_json(struct("pool", "point")))).alias("probe")
    max_queries = max((min(row.n_rows, row.n_cells) for row in query_stats), default=0)

    def materialize_incomplete_rows() -> DataFrame:
        return materialize(
            query_df.where(~all_not_null(features)).select(
                *PANEL_KEY, "pool", "point", mean_filled, query_hash
            )
        )

    def build_donor_index() -> DonorIndex:
        candidates_df = donor_df.dropna(thresh=1, subset=list(features)).select(
            *PANEL_KEY, "pool", "point"
        )
        if not max_queries:
            return DonorIndex.build(candidates_df.limit(0), {}, approximation)
        return DonorIndex.build(
            candidates_df, {row.pool: row.n_rows for row in donor_stats}, approximation
        )

    incomplete_df, index = run_concurrently(
        rows.sparkSession, [materialize_incomplete_rows, build_donor_index]
    )
    nearest_df = DonorSearch(
        _get_distinct_query_points(incomplete_df), index, max_queries, k, effort
    ).nearest()
    feature = get(name_array(features), "wanted").alias("feature")
    filled = coalesce(_inverse_distance_weighted_mean(), "mean").alias("filled")
    return join_skew_aware(
        _explode_missing_cells(incomplete_df), nearest_df, GAP_KEY, "left"
    ).select(*PANEL_KEY, feature, "donors", filled)


def fill_missing_values(
    rows: DataFrame, imputations: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace null features with the ``filled`` values from ``find_nearest_donors``. Complete rows are not shuffled."""
    fill_map = map_from_entries(collect_list(struct("feature", "filled"))).alias(
        "fills"
    )
    imputed_cols = {
        name: expr(f"coalesce(`{name}`, fills['{name}'])") for name in features
    }
    is_complete = all_not_null(features)
    imputed_df = (
        rows.where(~is_complete)
        .join(imputations.groupBy(*PANEL_KEY).agg(fill_map), list(PANEL_KEY))
        .withColumns(imputed_cols)
    )
    return rows.where(is_complete).unionByName(imputed_df.drop("fills"))


def impute(rows: DataFrame, features: Sequence[str], **search) -> DataFrame:
    """Impute missing features from the nearest donors. ``search`` options are passed to ``find_nearest_donors``."""
    return fill_missing_values(
        rows,
        materialize(find_nearest_donors(rows, features, **search).drop("donors")),
        features,
    )
