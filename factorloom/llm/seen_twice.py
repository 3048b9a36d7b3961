"""Filter out signatures that occur in only one set (the vast majority) before expanding them into rows.

Tasks pack signatures into 4-byte fingerprints by shard, storing each set ID (``holder``) once per shard. Each
shard's task records duplicate fingerprints in a sketch and emits only those. Hot shards are detected by sampling
and salted by set ID, and they bypass the filter. Only the list of hot shards is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil

from factorloom.llm.documents import map_text_blocks
from factorloom.llm.ragged import RaggedArray, lengths_to_offsets
from factorloom.operators.blocks import first_value, per_group

PACK_BATCH_SIZE = 2**20
SKETCH_BITS = 24
FINGERPRINT_BITS = 31
HOLDER_BYTES = 6

# Maps a task's text blocks to parallel arrays of 48-bit set IDs and signature hashes.
SignatureGenerator = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]


def _assign_shards(signatures: np.ndarray, n_shards: int) -> np.ndarray:
    return (signatures.view(np.uint64) >> 32).view(np.int64) * n_shards >> 32


def _batch_signatures(
    signature_blocks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    batch, size = [], 0
    for set_ids, signatures in signature_blocks:
        batch = [*batch, (set_ids, signatures)]
        size = size + len(set_ids)
        if size >= PACK_BATCH_SIZE:
            yield np.hstack(batch)
            batch, size = [], 0
    if size:
        yield np.hstack(batch)


@dataclass(frozen=True)
class _SaltedShardRouter:
    """Maps shards to partition IDs (``route``), salting the ``hot`` shards.

    A regular shard uses its own ID. Hot shards use IDs from ``n_shards`` up; ``salts`` gives how many each gets.
    """

    n_shards: int
    hot: np.ndarray
    salts: np.ndarray

    @classmethod
    def plan(
        cls,
        sample: DataFrame,
        sample_fraction: float,
        signature_fn: SignatureGenerator,
        n_shards: int,
        shard_size: int,
    ) -> _SaltedShardRouter:
        def count_per_shard(blocks):
            for _, signatures in _batch_signatures(signature_fn(blocks)):
                yield dict(
                    zip(
                        ["shard", "n"],
                        np.unique(
                            _assign_shards(signatures, n_shards), return_counts=True
                        ),
                    )
                )

        by_shard = map_text_blocks(
            sample, [], count_per_shard, "shard long, n long"
        ).groupBy("shard")
        hot_shards = by_shard.agg(
            ceil(F.sum("n") / sample_fraction / shard_size).alias("salts")
        ).where("salts > 2")
        return cls(
            n_shards,
            *(
                column.to_numpy()
                for column in hot_shards.toArrow().sort_by("shard").columns
            ),
        )

    def pack(self, set_ids: np.ndarray, signatures: np.ndarray) -> dict:
        """Pack signatures into one record per route. A fingerprint's lowest bit marks the start of a new set."""
        routes = _assign_shards(signatures, self.n_shards)
        is_hot = np.isin(routes, self.hot)
        hot_idx = np.searchsorted(self.hot, routes[is_hot])
        routes[is_hot] = (
            self.n_shards
            + lengths_to_offsets(self.salts)[hot_idx]
            + (set_ids[is_hot] >> 8) % self.salts[hot_idx]
        )
        order = np.argsort(
            routes.astype(np.min_scalar_type(routes.max())), kind="stable"
        )
        routes = routes[order]
        set_ids = set_ids[order]
        signatures = signatures[order]
        starts = np.flatnonzero(np.diff(routes, prepend=-1))
        is_new_set = np.diff(set_ids, prepend=-1) != 0
        is_new_set[starts] = True
        fingerprints = RaggedArray(
            signatures.astype(np.uint32) << 1 | is_new_set,
            np.append(starts, len(routes)),
        )
        ids_by_route = fingerprints.with_values(set_ids.astype("<i8")).where(is_new_set)
        id_bytes = (
            ids_by_route.values.view(np.uint8).reshape(-1, 8)[:, :HOLDER_BYTES].ravel()
        )
        return {
            "route": routes[starts],
            "shard": _assign_shards(signatures[starts], self.n_shards),
            "fingerprints": fingerprints.to_binary(),
            "holders": RaggedArray(
                id_bytes, HOLDER_BYTES * ids_by_route.bounds
            ).to_binary(),
        }

    def sift(self, records: pa.Table) -> dict:
        packed, id_bytes = (
            b"".join(records[name].to_pylist()) for name in ("fingerprints", "holders")
        )
        packed = np.frombuffer(packed, np.uint32)
        id_bytes = np.frombuffer(id_bytes, np.uint8).reshape(-1, HOLDER_BYTES)
        is_salted = first_value(records, "route") >= self.n_shards
        sorted_hashes = np.sort(packed >> 1)
        sketch = np.full(2**SKETCH_BITS, is_salted)
        sketch[
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
            >> FINGERPRINT_BITS - SKETCH_BITS
        ] = True
        candidate_idx = np.flatnonzero(sketch[packed >> 32 - SKETCH_BITS])

        id_bytes = id_bytes[np.cumsum(packed & 1, dtype=np.int32)[candidate_idx] - 1]
        set_ids = np.pad(id_bytes, [(0, 0), (0, 8 - HOLDER_BYTES)]).view("<i8").ravel()
        pairs = np.stack([set_ids, packed[candidate_idx] >> 1])
        pairs = pairs[:, np.lexsort(pairs)]
        set_ids, fingerprints = pairs[:, np.diff(pairs, prepend=-1).any(axis=0)]
        is_shared = (
            is_salted
            | (np.diff(fingerprints, prepend=-1) == 0)
            | (np.diff(fingerprints, append=-1) == 0)
        )
        signatures = first_value(records, "shard") << FINGERPRINT_BITS | fingerprints
        return {"holder": set_ids[is_shared], "signature": signatures[is_shared]}


def find_shared_signatures(
    docs: DataFrame,
    signature_fn: SignatureGenerator,
    n_signatures: int,
    shard_size: int,
    sample_fraction: float,
) -> DataFrame:
    """Return distinct (``holder``, truncated ``signature``) rows for all signatures shared by multiple sets.

    The result may include a few false positives. Each task processes about ``shard_size`` of the ``n_signatures``.
    Hot shards are detected by sampling ``sample_fraction`` of the texts.
    """
    n_shards = max(
        math.ceil(n_signatures / shard_size),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    router = _SaltedShardRouter.plan(
        docs.select("text").sample(sample_fraction, seed=0),
        sample_fraction,
        signature_fn,
        n_shards,
        shard_size,
    )

    def pack_blocks(blocks):
        return (
            router.pack(*batch) for batch in _batch_signatures(signature_fn(blocks))
        )

    packed = map_text_blocks(
        docs,
        [],
        pack_blocks,
        "route int, shard int, fingerprints binary, holders binary",
    )
    packed = packed.repartitionById(n_shards + int(router.salts.sum()), "route")
    return per_group(
        packed, ["route"], router.sift, "holder long, signature long"
    ).drop("route")
