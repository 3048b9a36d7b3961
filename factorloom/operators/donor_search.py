"""An exact nearest-neighbour search that never joins rows to rows.

Donor rows are partitioned into regions by a tree along the principal axes of the features. A *probe*, which
is a row with all its gaps, first visits its own region. The donors found there give it a radius, and it then
visits only the regions, and within these only the leaves, that a lower bound on the distance does not rule out.
A visit returns at most ``k`` donors a gap, so nothing but donors, probes and a few candidates is ever shuffled.

Neighbouring regions form *districts*, one to a task. Donors and probes travel there in compressed parcels: a donor
once for both visits, and a probe once for all the regions that it visits in a district.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.functions.neighbours import DonorBlock
from factorloom.functions.parcels import rebatch, packed, unpack_batches
from factorloom.functions.regions import SAMPLE_PER_LEAF, ProjectionAxes, RegionTree
from factorloom.functions.values import deterministic_uniform
from factorloom.operators.blocks import sort_block, stack_arrays
from factorloom.operators.panel import PANEL_KEY
from factorloom.operators.skew import top_per_group
from factorloom.session import block_rows, materialize, get_shuffle_partitions

GAP_KEY = ("probe", "wanted")
# Donors are not spread over more regions than it takes to bring each down to this many.
REGION_ROWS = 2**15
# The tree's depth bounds its sample, to about 100,000 rows. A region that stays too large is split at random.
MAX_LEVELS = 12
MIN_SAMPLE_SIZE = 2048
# Gaps in a donor loosen the bound, so donors with up to each of these numbers of them have regions of their own.
GAP_CLASSES = (0, 1, 2**31)
# For the same reason, a donor with gaps takes about this many times the work of a complete one.
INCOMPLETE_COST_FACTOR = 16
# There are this many districts for each shuffle partition, or more if each would exceed that many blocks of donors.
DISTRICTS_PER_PARTITION, DISTRICT_BLOCKS = 3, 8
# A task unpacks this many probes at a time, and routes no more than could make that many visits.
PROBES_AT_ONCE, VISITS_AT_ONCE = 2**15, 2**21
ROUTING_BATCH_SIZE = 2**12

CANDIDATE_SCHEMA = "probe binary, wanted int, distance double, security_id string, month_end date, value double"


@dataclass(frozen=True)
class Approximation:
    """Skip the regions that could improve on the donors of a probe's own by no more than the factor ``slack``.

    That factor is a hard bound on the error; the usual error is far smaller. The regions, of about
    ``region_rows`` donors, now shape the result, so no setting of the session has a say in them.
    """

    slack: float = 4.0
    region_rows: int = 4096


@dataclass(frozen=True)
class DonorPartitioner:
    """Where donors live. All pools share one tree, each down to the ``depths`` that suit its classes of donors."""

    axes: ProjectionAxes
    tree: RegionTree
    pools: np.ndarray
    depths: np.ndarray
    largest_class: int

    @classmethod
    def draw(
        cls, donors: DataFrame, n_donors: Mapping[int, int], region_rows: int
    ) -> DonorPartitioner | None:
        """From a sample of the donors, drawn by hash. None if every pool can be one region."""
        if max(n_donors.values(), default=0) <= region_rows:
            return None
        pools, sizes = np.array(sorted(n_donors.items())).T
        depth = min(MAX_LEVELS, math.ceil(math.log2(sizes.max() / region_rows)))
        drawn = deterministic_uniform(0, *PANEL_KEY) < max(
            MIN_SAMPLE_SIZE, SAMPLE_PER_LEAF << depth
        ) / int(sizes.sum())
        sample = stack_arrays(
            sort_block(donors.where(drawn).toArrow(), PANEL_KEY)["point"]
        )
        if not len(sample):
            return None
        axes = ProjectionAxes.principal(sample)
        shares = np.bincount(
            cls.classes(axes, sample), minlength=len(GAP_CLASSES)
        ) / len(sample)
        depths = np.ceil(
            np.log2((np.outer(sizes, shares) / region_rows).clip(1, 2**depth))
        ).astype(int)
        return cls(
            axes,
            RegionTree.halving(axes.images(sample), depth, axes.variances),
            pools,
            depths,
            shares.argmax(),
        )

    @staticmethod
    def classes(axes: ProjectionAxes, points: np.ndarray) -> np.ndarray:
        return np.searchsorted(GAP_CLASSES, axes.gaps(points).sum(axis=1))

    def _region(self, pool, kind, node):
        """A number for a node of the tree in one pool and class. Those of one level follow each other."""
        return (pool * len(GAP_CLASSES) + kind) * (len(self.tree.low) + 1) + node

    def _depth(self, pool, kind):
        return self.depths[np.searchsorted(self.pools[:-1], pool), kind]

    def _homes(self, pools: np.ndarray, points: np.ndarray, kind) -> np.ndarray:
        node = self.tree.locate(
            self.axes.images(points)
        ) >> self.tree.depth - self._depth(pools, kind)
        return self._region(pools, kind, node)

    def donor_homes(self, donors: pa.Table) -> np.ndarray:
        """The region that each donor's ``point`` lies in."""
        points = stack_arrays(donors["point"])
        return self._homes(_pool_ids(donors), points, self.classes(self.axes, points))

    def probe_homes(self, probes: pa.Table) -> np.ndarray:
        """Probes go with the largest class of donors."""
        return self._homes(
            _pool_ids(probes), stack_arrays(probes["point"]), self.largest_class
        )

    def loads(self, n_donors: Mapping[int, int]) -> dict[int, int]:
        """How much of a district each region fills: its donors, or as many average ones as would take its work."""
        region, sizes = np.array(list(n_donors.items()), np.int64).reshape(-1, 2).T
        has_gaps = region // (len(self.tree.low) + 1) % len(GAP_CLASSES) > 0
        work = sizes * np.where(has_gaps, INCOMPLETE_COST_FACTOR, 1)
        loads = np.maximum(sizes, work * (sizes.sum() / max(1, work.sum()))).astype(
            np.int64
        )
        return dict(zip(region.tolist(), loads.tolist()))

    def away(self, probes: pa.Table, slack: float) -> np.ndarray:
        """Each (probe, region) besides its home that could hold a donor within its ``radius`` over ``slack``."""
        pools = _pool_ids(probes)
        points = stack_arrays(probes["point"])
        visits = [np.empty((2, 0), np.int64)]
        radii = probes["radius"].to_numpy() / slack
        for kind, most_gaps in enumerate(GAP_CLASSES):
            shadows = self.axes.shadows(points, most_gaps)
            depths = self._depth(pools, kind)
            for depth in np.unique(depths).tolist():
                reached = self.tree.within(
                    shadows, radii, depth, np.flatnonzero(depths == depth)
                )
                visits += [
                    (near, self._region(pools[near], kind, node))
                    for node, near in reached
                ]
        visits = np.hstack(visits)
        return visits[:, visits[1] != self.probe_homes(probes)[visits[0]]]


def _pool_ids(rows: pa.Table) -> np.ndarray:
    return rows["pool"].to_numpy()


def _iter_runs(ascending: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value, and where it stands."""
    values, starts = np.unique(ascending, return_index=True)
    return zip(values.tolist(), map(slice, starts, [*starts[1:], len(ascending)]))


def _rows_per_region(spark: SparkSession, n_donors: int) -> int:
    """A probe is copied for each visit, so regions are as large as tasks allow without leaving any idle."""
    return min(
        max(REGION_ROWS, math.ceil(n_donors / get_shuffle_partitions(spark))),
        block_rows(spark),
    )


class RegionPartitions(NamedTuple):
    """Each ``region`` with donors, ascending, and its ``first`` district. A crowded one has ``n_parts`` in a row."""

    region: np.ndarray
    first: np.ndarray
    n_parts: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, n_donors: Mapping[int, int]) -> RegionPartitions:
        """From the number of donors in each region, or the number that they count for."""
        region, sizes = np.array(sorted(n_donors.items()), np.int64).reshape(-1, 2).T
        share = math.ceil(
            sizes.sum() / (DISTRICTS_PER_PARTITION * get_shuffle_partitions(spark))
        )
        capacity = min(
            max(REGION_ROWS // DISTRICT_BLOCKS, share),
            DISTRICT_BLOCKS * block_rows(spark),
        )
        n_parts = np.maximum(1, sizes // max(capacity, block_rows(spark)))
        steps = n_parts * (np.diff(np.cumsum(sizes) // capacity, prepend=0) > 0)
        return cls(region, np.cumsum(steps) - steps, n_parts)

    def gather(self, parcels: DataFrame) -> DataFrame:
        """Give each ``district`` a partition of its own."""
        return parcels.repartitionById(
            int((self.first + self.n_parts).max(initial=1)), "district"
        )

    def deal(
        self, probes: pa.Table, probe: np.ndarray, region: np.ndarray
    ) -> Iterator[tuple[int, pa.Table]]:
        """Each district that these visits lead to, with its probes and the ``regions`` that each visits there."""
        is_inhabited = np.isin(region, self.region)
        probe = probe[is_inhabited]
        at = np.searchsorted(self.region, region[is_inhabited])
        visit = np.repeat(np.arange(len(at)), self.n_parts[at])
        district = (self.first[at] + self.n_parts[at] - np.cumsum(self.n_parts[at]))[
            visit
        ] + np.arange(len(visit))
        order = np.argsort(district * len(probes) + probe[visit])
        for number, own in _iter_runs(district[order]):
            visits = visit[order[own]]
            visitors, starts = np.unique(probe[visits], return_index=True)
            regions = pa.ListArray.from_arrays(
                np.append(starts, len(visits)).astype(np.int32), self.region[at[visits]]
            )
            yield number, probes.take(visitors).append_column("regions", regions)


def _pack_by_region(
    donors: DataFrame, homes: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Store the donors in parcels, each with ``n_donors`` of one ``region``."""
    limit = block_rows(donors.sparkSession)

    def pack(batches):
        for lot in rebatch(batches, limit):
            regions = np.concatenate(
                [homes(some) for some in rebatch(lot.to_batches(), ROUTING_BATCH_SIZE)]
            )
            order = np.argsort(regions, kind="stable")
            groups = (
                (region, lot.select([*PANEL_KEY, "point"]).take(order[own]))
                for region, own in _iter_runs(regions[order])
            )
            parcels = [(region, len(rows), packed(rows)) for region, rows in groups]
            yield pa.record_batch(
                list(map(list, zip(*parcels))), ["region", "n_donors", "parcel"]
            )
        pa.default_memory_pool().release_unused()

    return materialize(
        donors.mapInArrow(pack, "region long, n_donors long, parcel binary")
    )


@dataclass(frozen=True)
class DonorIndex:
    """The ``donors`` in parcels, each with its ``region`` and ``district``. It depends on no probe."""

    donors: DataFrame
    districts: RegionPartitions
    regions: DonorPartitioner | None
    slack: float

    @classmethod
    def build(
        cls,
        donors: DataFrame,
        n_donors: Mapping[int, int],
        approximation: Approximation | None,
    ) -> DonorIndex:
        """Donors have a key, a ``pool`` and a ``point``; ``n_donors`` counts each pool's. Large pools are divided."""
        spark = donors.sparkSession
        plan = approximation or Approximation(
            1.0, _rows_per_region(spark, sum(n_donors.values()))
        )
        regions = DonorPartitioner.draw(donors, n_donors, plan.region_rows)
        parcels = _pack_by_region(donors, regions.donor_homes if regions else _pool_ids)
        # The calendar and the tree's depth bound the number of regions.
        sizes = (
            dict(parcels.groupBy("region").sum("n_donors").collect())
            if regions
            else n_donors
        )
        districts = RegionPartitions.of(
            spark, regions.loads(sizes) if regions else sizes
        )
        parcels = parcels.join(
            broadcast(spark.createDataFrame(pa.table(districts._asdict()))), "region"
        )
        district = "int(first + pmod(xxhash64(parcel), n_parts)) as district"
        return cls(
            parcels.selectExpr(district, "region", "parcel"),
            districts,
            regions,
            plan.slack,
        )


def _probes_for_region(
    parcels: pa.ChunkedArray, region: int
) -> Iterator[pa.RecordBatch]:
    for probes in unpack_batches(parcels):
        routes = probes["regions"]
        yield probes.take(
            pc.list_parent_indices(routes).filter(pc.equal(routes.flatten(), region))
        )


def _find_candidates(probes: pa.Table, residents: pa.Table, block: DonorBlock) -> dict:
    points = stack_arrays(probes["point"])
    probe, wanted, donor, distance = block.nearest(
        points, np.isnan(points), probes["radius"].to_numpy()
    )
    return {
        "probe": probes["probe"].take(probe),
        "wanted": wanted,
        "distance": distance,
        **{name: residents[name].take(donor) for name in PANEL_KEY},
        "value": block.donors[donor, wanted],
    }


@dataclass(frozen=True)
class DonorSearch:
    """The search for the ``k`` nearest donors of each gap of a probe, among those of its ``pool``.

    Probes have a ``probe`` id, a ``point`` and ``n_gaps`` (those that some donor can fill); no pool has more than
    ``most_probes``. The number of distances that the search works out is added to ``effort``.
    """

    probes: DataFrame
    index: DonorIndex
    most_probes: int
    k: int
    effort: Accumulator | None = None

    def nearest(self) -> DataFrame:
        """Per ``probe`` and ``wanted`` position, its ``donors``, nearest first."""
        probes = self.probes.select(
            "probe", "pool", "point", "n_gaps", lit(math.inf).alias("radius")
        )
        # Both visits are in one plan, so that the second reads the donors' shuffle of the first.
        donors = self.index.districts.gather(self.index.donors)
        regions = self.index.regions
        slack = self.index.slack
        homes = regions.probe_homes if regions else _pool_ids
        at_home = self._visit(
            self._sent(probes, lambda lot: (np.arange(len(lot)), homes(lot))), donors
        )
        if regions is None:
            return self._best(at_home)

        radius = expr("if(n_served = n_gaps, reach, radius)")
        probes = probes.join(self._served(at_home), "probe", "left").withColumn(
            "radius", radius
        )
        return self._best(
            self._visit(
                self._sent(probes, lambda lot: regions.away(lot, slack)), donors
            )
        )

    def _served(self, candidates: DataFrame) -> DataFrame:
        """For each probe the best donors ``found``, their ``reach``, and the ``n_served`` gaps with ``k``."""
        best = top_per_group(
            candidates.repartition("probe"), GAP_KEY, ["distance", *PANEL_KEY], self.k
        )
        found = collect_list(struct(*candidates.columns)).alias("found")
        n_served = count_if(col("rank") == self.k).alias("n_served")
        return best.groupBy("probe").agg(
            found, n_served, F.max("distance").alias("reach")
        )

    def _sent(self, probes: DataFrame, route: Callable[[pa.Table], tuple]) -> DataFrame:
        """Parcels of the probes for the districts of the (probe, region) pairs that ``route`` gives.

        The candidates that probes have ``found`` already go to their home districts, in parcels marked ``is_found``.
        """
        districts = self.index.districts
        regions = self.index.regions
        schema = StructType.fromDDL("district int, is_found boolean, parcel binary")
        n_at_once = min(
            PROBES_AT_ONCE, math.ceil(VISITS_AT_ONCE / max(1, len(districts.region)))
        )
        arrow_schema, n_at_once = to_arrow_schema(schema), min(
            n_at_once, block_rows(probes.sparkSession)
        )

        def send(batches):
            for lot in rebatch(batches, n_at_once):
                for district, visitors in districts.deal(
                    lot.select(["probe", "point", "radius"]), *route(lot)
                ):
                    yield pa.record_batch(
                        [[district], [False], [packed(visitors)]], schema=arrow_schema
                    )
                if "found" in lot.column_names and len(
                    lot := lot.filter(lot["found"].is_valid())
                ):
                    home = districts.first[
                        np.searchsorted(districts.region, regions.probe_homes(lot))
                    ]
                    for district in np.unique(home):
                        found = pa.Table.from_struct_array(
                            pc.list_flatten(lot["found"].filter(home == district))
                        )
                        yield pa.record_batch(
                            [[district], [True], [packed(found)]], schema=arrow_schema
                        )

        return districts.gather(probes.mapInArrow(send, schema))

    def _visit(self, sent: DataFrame, donors: DataFrame) -> DataFrame:
        """The best donors for each gap of a probe, from every block of donors of the regions it was ``sent`` to."""
        k = self.k
        effort = self.effort
        axes = self.index.regions and self.index.regions.axes
        limit = block_rows(sent.sparkSession)
        schema = to_arrow_schema(StructType.fromDDL(CANDIDATE_SCHEMA))

        def search(arrived: pa.Table, district: pa.Table) -> pa.Table:
            visitors = arrived.filter(pc.invert(arrived["is_found"]))["parcel"]
            found = [schema.empty_table()]
            found += [
                pa.table(some).cast(schema)
                for some in unpack_batches(
                    arrived.filter(arrived["is_found"])["parcel"]
                )
            ]
            for region in (
                district["region"].unique().to_pylist() if len(visitors) else []
            ):
                parcels = (
                    district["parcel"][at]
                    for at in np.flatnonzero(district["region"].to_numpy() == region)
                )
                for residents in rebatch(unpack_batches(parcels), limit):
                    block = None
                    for probes in rebatch(
                        _probes_for_region(visitors, region), PROBES_AT_ONCE
                    ):
                        if block is None:
                            residents = sort_block(residents, PANEL_KEY)
                            block = DonorBlock(
                                stack_arrays(residents["point"]), k, axes
                            )
                        found.append(
                            pa.table(
                                _find_candidates(probes, residents, block),
                                schema=schema,
                            )
                        )
                    if block and effort is not None:
                        effort.add(block.n_screened)
                    # Otherwise this block would still be held while the next is unpacked.
                    del block, residents
            pa.default_memory_pool().release_unused()
            return pa.concat_tables(found)

        # Very many probes meet a district's donors in turns. The donors are repeated only after their shuffle.
        n_turns = max(1, math.ceil(self.most_probes / (DISTRICT_BLOCKS * limit)))
        sides = (
            sent.withColumn("turn", pmod(F.hash("parcel"), lit(n_turns))),
            donors.withColumn("turn", explode(sequence(lit(0), lit(n_turns - 1)))),
        )
        left, right = (
            side.toDF(*side.columns).groupBy("district", "turn") for side in sides
        )
        return left.cogroup(right).applyInArrow(search, CANDIDATE_SCHEMA)

    def _best(self, candidates: DataFrame) -> DataFrame:
        nearest = top_per_group(candidates, GAP_KEY, ["distance", *PANEL_KEY], self.k)
        donors = sort_array(collect_list(struct("distance", *PANEL_KEY, "value")))
        return nearest.groupBy(*GAP_KEY).agg(donors.alias("donors"))
