"""Test the nearest-neighbour search against a brute-force pairwise reference."""

import re
from datetime import date

import hypothesis
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from factorloom.functions.neighbours import DonorBlock
from factorloom.functions.parcels import unpack_batches
from factorloom.functions.regions import ProjectionAxes, RegionTree
from factorloom.operators import imputation
from factorloom.operators.donor_search import REGION_ROWS, RegionPartitions, DonorIndex
from factorloom.plans import panels, panels_sql
from factorloom.session import BLOCK_ROWS_CONF, materialize
from tests import brute_force
from tests.brute_force import KEY_COLUMNS
from tests.support import (
    assert_same_rows,
    to_pandas,
    settings,
    sql,
    stored,
    measure_peak_memory,
)

COORDINATES = st.sampled_from(
    [np.nan, 0.0, 1.0, 2.0, -1.0, 0.1, 0.1000001, 1e-9, 1e6, 1e6 + 1, -1e30]
)
POINTS = arrays(
    float,
    st.tuples(st.integers(1, 30), st.just(4)),
    elements=COORDINATES,
    fill=st.nothing(),
)


def assert_nearest_donors(points, donors, impute_mask, k, radius=np.inf):
    point_idx, feature_idx, donor_idx, _ = DonorBlock(donors, k).nearest(
        points, impute_mask, np.full(len(points), radius)
    )
    assert impute_mask[point_idx, feature_idx].all()
    for row, column in zip(*np.nonzero(impute_mask)):
        distances = brute_force.compute_distances(donors, points[row])
        eligible = np.flatnonzero((distances <= radius) & ~np.isnan(donors[:, column]))
        nearest = eligible[np.argsort(distances[eligible], kind="stable")[:k]]
        assert (
            donor_idx[(point_idx == row) & (feature_idx == column)].tolist()
            == nearest.tolist()
        )


@hypothesis.settings(max_examples=300, deadline=None, database=None)
@hypothesis.given(POINTS, POINTS, arrays(bool, (30, 4)), st.integers(1, 3))
def test_candidate_pruning_preserves_nearest_donors(points, donors, impute_mask, k):
    assert_nearest_donors(points, donors, impute_mask[: len(points)], k)
    assert_nearest_donors(points, donors, ~impute_mask[: len(points)], k)


@pytest.mark.parametrize("radius", [np.inf, 0.6])
def test_batch_search_handles_dense_sparse_and_all_null_features(radius):
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 6, (4000, 7)).astype(float)
    rows[rng.random(rows.shape) < [0, 0, 0.02, 0.3, 0.6, 0.995, 1]] = np.nan
    assert_nearest_donors(rows[:700], rows, np.isnan(rows[:700]), 2, radius)


@hypothesis.settings(max_examples=300, deadline=None, database=None)
@hypothesis.given(
    POINTS,
    POINTS,
    st.integers(0, 8),
    st.sampled_from([0.0, 0.5, 1.0, 1e5]),
    st.booleans(),
)
def test_region_routing_covers_all_donors_within_radius(
    points, donors, depth, radius, tighten_bounds
):
    axes = ProjectionAxes.principal(donors[::2])
    regions = RegionTree.halving(axes.images(donors[::2]), depth)
    projections = axes.images(donors)
    region_ids = regions.locate(projections)
    regions = (
        regions.fitted(projections[:, np.argsort(region_ids)], np.sort(region_ids))
        if tighten_bounds
        else regions
    )
    query_projections = axes.shadows(points, axes.gaps(donors).sum(axis=1).max())
    queries_by_region = dict(
        regions.within(
            query_projections,
            np.full(len(points), radius),
            depth,
            np.arange(len(points)),
        )
    )
    for row in range(len(points)):
        assert all(
            row in queries_by_region[region]
            for region in region_ids[
                brute_force.compute_distances(donors, points[row]) <= radius
            ]
        )


def test_single_precision_bounds_include_donor_exactly_at_radius():
    rng = np.random.default_rng(6)
    donors = np.sort(rng.random((64, 1)), axis=0)
    points = rng.random((2000, 1))
    axes = ProjectionAxes.principal(donors)
    distances = np.abs(points - donors.T)
    projections = axes.images(donors)
    regions = RegionTree.halving(projections, 6)
    region_ids = regions.locate(projections)
    regions = regions.fitted(
        projections[:, np.argsort(region_ids)], np.sort(region_ids)
    ).in_single_precision()
    query_projections = axes.shadows(points, 0).in_single_precision(1)
    queries_by_region = dict(
        regions.within(
            query_projections, distances.min(axis=1), 6, np.arange(len(points))
        )
    )
    assert all(
        row in queries_by_region[region]
        for row, region in enumerate(region_ids[distances.argmin(axis=1)])
    )
    assert sum(map(len, queries_by_region.values())) < 1.1 * len(points)


def make_correlated_panel(n_rows: int) -> pd.DataFrame:
    """Generate 22 features from five latent factors, with a few outliers and missing values in up to 2% of rows."""
    rng = np.random.default_rng(2)
    values = 22 * rng.normal(size=(n_rows, 5))[:, np.arange(22) % 5] + 14 * rng.normal(
        size=(n_rows, 22)
    )
    values[rng.random(values.shape) < 0.0002] = 1e9
    values[::50][rng.random(values[::50].shape) < 0.06] = np.nan
    rows = pd.DataFrame(values).add_prefix("x")
    return rows.assign(
        security_id=[f"S{n:06}" for n in rows.index], month_end=date(2004, 1, 31)
    )


def test_distance_computations_scale_subquadratically(spark, tmp_path):
    distance_counts = []
    for rows in (make_correlated_panel(15_000), make_correlated_panel(150_000)):
        feature_cols = list(rows)[:22]
        distance_counter = spark.sparkContext.accumulator(0)
        rows.to_parquet(tmp_path / str(len(rows)))
        panel = spark.read.parquet(str(tmp_path / str(len(rows))))
        cells = to_pandas(
            imputation.find_nearest_donors(
                panel, feature_cols, effort=distance_counter
            ).drop("donors")
        )
        expected = brute_force.nearest_donors(
            rows[:2000], feature_cols, pool=rows
        ).drop(columns="second")
        assert_same_rows(cells[cells.security_id < "S002000"], expected)
        distance_counts.append(distance_counter.value)
    assert (
        distance_counts[1] < 65 * distance_counts[0]
        and distance_counts[1] < 0.4 * len(rows) * cells.security_id.nunique()
    )


def test_search_peak_memory_is_below_twice_block_size():
    donors = np.ascontiguousarray(make_correlated_panel(60_000).iloc[:, :22])
    axes = ProjectionAxes.principal(donors[::31])
    points = donors[:5000:50]
    radius = np.full(len(points), np.inf)
    matches, peak_bytes = measure_peak_memory(
        lambda: DonorBlock(donors, 2, axes).nearest(points, np.isnan(points), radius)
    )
    assert (
        len(matches[0]) == 2 * np.isnan(points).sum() and peak_bytes < 2 * donors.nbytes
    )


def test_imputation_matches_worked_example(spark):
    values = [
        (1.0, 2.0, None),
        (3.0, 4.0, 3.0),
        (None, 6.0, 5.0),
        (8.0, 8.0, 7.0),
        (None, None, None),
    ]
    rows = [(f"S{n}", date(2004, 1, 31), *row) for n, row in enumerate(values)]
    panel = spark.createDataFrame(
        rows, "security_id string, month_end date, a double, b double, c double"
    )
    imputed = to_pandas(imputation.impute(panel, ["a", "b", "c"])).sort_values(
        KEY_COLUMNS
    )[["a", "b", "c"]]
    np.testing.assert_allclose(
        imputed, [(1, 2, 11 / 3), (3, 4, 3), (5.5, 6, 5), (8, 8, 7), (4, 5, 5)]
    )


def test_search_with_few_large_regions_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    feature_cols = list("abcd")
    rows = pd.DataFrame(rng.normal(size=(2 * REGION_ROWS + 1, 4)), columns=feature_cols)
    rows[:40] = rows[:40].mask(rng.random((40, 4)) < 0.4)
    rows = rows.assign(
        security_id=[f"S{n:06}" for n in rows.index], month_end=date(2004, 1, 31)
    )
    panel = spark.createDataFrame(pa.Table.from_pandas(rows))
    cells = imputation.find_nearest_donors(materialize(panel), feature_cols).drop(
        "donors"
    )
    assert_same_rows(
        cells, brute_force.nearest_donors(rows, feature_cols).drop(columns="second")
    )


def test_query_is_sent_once_per_partition(spark):
    partitions = RegionPartitions.of(
        spark, dict.fromkeys(range(600), 70_000) | {600: 2_500_000}
    )
    queries_by_partition = dict(
        partitions.deal(pa.table({"probe": [b"a"]}), np.zeros(700, int), np.arange(700))
    )
    assert len(queries_by_partition) < 60 and all(
        len(queries) == 1 for queries in queries_by_partition.values()
    )
    assert [
        region
        for queries in queries_by_partition.values()
        for region in queries["regions"][0].as_py()
    ] == [*range(601), 600, 600]


def test_donors_with_missing_values_are_spread_across_partitions(spark):
    points = np.random.default_rng(5).normal(size=(40_000, 4))
    points[:1200, :2] = np.nan
    rows = pd.DataFrame(points, columns=list("abcd")).assign(
        month_end=date(2004, 1, 31), pool=0
    )
    panel = spark.createDataFrame(
        pa.Table.from_pandas(rows.assign(security_id=rows.index.astype(str)))
    )
    with settings(spark, {BLOCK_ROWS_CONF: 1000}):
        index = DonorIndex.build(
            panel.selectExpr(*KEY_COLUMNS, "pool", "array(a, b, c, d) as point"),
            {0: len(rows)},
            None,
        )
    serialized_donors = index.donors.toArrow()
    null_counts = pd.Series(
        [
            sum(
                batch["point"].flatten().null_count
                for batch in unpack_batches([payload])
            )
            for payload in serialized_donors["parcel"]
        ]
    )
    nulls_by_partition = null_counts.groupby(
        serialized_donors["district"].to_numpy()
    ).sum()
    assert (
        nulls_by_partition.sum() == 2400
        and (nulls_by_partition > 0).sum() > 1
        and nulls_by_partition.max() < 2000
    )


def test_donor_shuffle_is_reused_across_search_passes(spark, capsys):
    rng = np.random.default_rng(4)
    feature_cols = list("abcd")
    rows = pd.DataFrame(rng.normal(size=(1200, 4)), columns=feature_cols).mask(
        rng.random((1200, 4)) < 0.2
    )
    rows[:500] = 0.0
    rows = rows.assign(
        security_id=[f"S{n:06}" for n in rows.index], month_end=date(2004, 1, 31)
    )
    with settings(spark, {BLOCK_ROWS_CONF: 25}):
        panel = materialize(spark.createDataFrame(pa.Table.from_pandas(rows)))
        cells = imputation.find_nearest_donors(panel, feature_cols).drop("donors")
        actual = pd.DataFrame(cells.collect(), columns=cells.columns)
    assert_same_rows(
        actual, brute_force.nearest_donors(rows, feature_cols).drop(columns="second")
    )
    cells.explain()
    assert re.search(r"ReusedExchange \[district#\d+, region#", capsys.readouterr().out)


@pytest.fixture(
    params=[("sample_dir", 100), ("awkward_dir", 40)], ids=["sample", "hot keys"]
)
def data_dir(spark, request):
    """Yield an input directory, with a block size small enough to split the search into many regions."""
    fixture_name, block_rows = request.param
    with settings(spark, {BLOCK_ROWS_CONF: block_rows}):
        yield request.getfixturevalue(fixture_name)


@pytest.mark.parametrize("job", [panels.knn_impute, panels.knn_impute_by_month])
def test_exact_imputation_matches_brute_force(spark, data_dir, tmp_path, job):
    within_month = job is panels.knn_impute_by_month
    panel = sql(panels_sql.CLEAN_PANEL, data_dir)
    rows = (
        panel.drop(columns="ret_score")
        if within_month
        else brute_force.labelled(panel, "ret_score")
    )
    feature_cols = brute_force.get_feature_names(rows)

    cells = job(spark, data_dir, tmp_path)

    assert_same_rows(
        cells,
        brute_force.nearest_donors(rows, feature_cols, within_month).drop(
            columns="second"
        ),
    )
    expected = brute_force.impute_missing(rows, feature_cols, within_month)
    assert_same_rows(
        stored(spark, tmp_path, "filled_panel")[KEY_COLUMNS + feature_cols],
        expected[KEY_COLUMNS + feature_cols],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approximate_donors_are_within_tolerance_and_reproduce_imputed_values(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = brute_force.labelled(sql(panels_sql.CLEAN_PANEL, data_dir), "ret_score")
    feature_cols = brute_force.get_feature_names(rows)
    points = rows.set_index(KEY_COLUMNS)[feature_cols]
    exact = brute_force.nearest_donors(rows, feature_cols)

    cells = to_pandas(panels.approx_knn_impute(spark, data_dir))

    with settings(spark, {BLOCK_ROWS_CONF: 100}):
        assert_same_rows(panels.approx_knn_impute(spark, data_dir), cells)
    assert_same_rows(cells[[*KEY_COLUMNS, "feature"]], exact[[*KEY_COLUMNS, "feature"]])
    within_tolerance = []
    for cell in cells.merge(
        exact, on=[*KEY_COLUMNS, "feature"], suffixes=("", "_exactly")
    ).itertuples():
        if pd.isna(cell.second):
            assert cell.donor2_id is None and cell.filled == pytest.approx(
                cell.filled_exactly
            )
            continue
        donors = points.loc[
            [(cell.donor1_id, cell.donor1_month), (cell.donor2_id, cell.donor2_month)]
        ]
        query_point = points.loc[cell.security_id, cell.month_end]
        distances = brute_force.compute_distances(
            donors.to_numpy(), query_point.to_numpy()
        )
        assert donors.index.is_unique and distances[0] <= distances[1] + 1e-12
        weights = distances == 0 if distances[0] == 0 else 1 / distances
        assert cell.filled == pytest.approx(
            np.average(donors[cell.feature], weights=weights)
        )
        within_tolerance.append(distances[1] <= 1.2 * cell.second)
    assert np.mean(within_tolerance) >= 0.9
