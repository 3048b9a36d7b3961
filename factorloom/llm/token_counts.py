"""Count byte-level BPE tokens with vectorized merges, without building token lists.

The pre-tokens of a block of documents are stored in one ragged array. Each iteration applies every
pre-token's lowest-ranked merge in a few array operations and drops the finished pre-tokens. The token
count is the number of symbols left when no merge applies. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from factorloom.llm.documents import text_column, sanitized_text
from factorloom.llm.pieces import (
    BoundedCache,
    PreTokenizer,
    split_pieces,
    read_vocabulary,
)
from factorloom.llm.ragged import RaggedArray, lengths_to_offsets

# Sentinel that terminates each pre-token. It never merges, so no merge spans two pre-tokens.
END = -1
NO_MERGE = np.iinfo(np.int32).max


def _byte_characters() -> list[str]:
    """Return the vocabulary's byte-to-Unicode map: visible Latin-1 bytes map to themselves, others to U+0100 and up."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            spec.get("normalizer")
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported))
        )
        and all(
            re.fullmatch(r"[<\[][^\s.,]+", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in spec["added_tokens"]
        )
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical symbols, starting from the left."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) == 1, 0, indices)
    )
    return positions[(indices - run_starts) % 2 == 0]


@dataclass(frozen=True)
class MergeTable:
    """Byte-level BPE merge rules: pairs sorted by key, their ranks, and the merged token ID for each rank."""

    byte_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    special: tuple[str, ...]

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> MergeTable:
        """Load a ``tokenizers`` JSON file, raising ``ValueError`` unless it is plain byte-level BPE."""
        spec = json.loads(read_vocabulary(name, folder))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        left, right, merged_ids = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32
        ).T
        pairs = _pair_keys(left, right)
        order = np.argsort(pairs).astype(np.int32)
        byte_symbols = np.array([vocab[char] for char in _byte_characters()], np.int32)
        special_tokens = tuple(token["content"] for token in spec["added_tokens"])
        return cls(byte_symbols, pairs[order], order, merged_ids, special_tokens)

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = _pair_keys(symbols[positions], symbols[positions + 1])
        pair_idx = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[pair_idx] == keys, self.ranks[pair_idx], NO_MERGE)

    def surviving_symbols(self, pre_tokens: RaggedArray) -> np.ndarray:
        """Return the token count of each byte sequence after applying all merges."""
        counts = pre_tokens.lengths
        symbols = np.insert(
            self.byte_symbols[pre_tokens.values], pre_tokens.bounds[1:], END
        )
        ranks = np.append(
            self._ranks_at(symbols, np.arange(len(symbols) - 1)), np.int32(NO_MERGE)
        )
        active = np.arange(len(counts))
        while len(active):
            offsets = lengths_to_offsets(counts[active] + 1)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, np.diff(offsets))
            keep_mask = target_ranks != NO_MERGE
            positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            counts[active] -= np.diff(np.searchsorted(positions, offsets))
            active = active[min_ranks != NO_MERGE]

            symbols[positions] = self.products[ranks[positions]]
            ranks[positions], keep_mask[positions + 1] = -1, False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merged_positions = np.flatnonzero(ranks < 0)
            for stale_positions in (merged_positions - 1, merged_positions):
                ranks[stale_positions] = self._ranks_at(symbols, stale_positions)
        return counts

    def count_pieces(self, pieces: list[str]) -> list[int]:
        pre_tokens_by_piece = list(map(PreTokenizer(self.special), pieces))
        pre_tokens = pa.array(
            list(chain.from_iterable(pre_tokens_by_piece)), pa.string()
        )
        counts = self.surviving_symbols(RaggedArray.from_bytes(pre_tokens))
        counts[
            pc.is_in(pre_tokens, pa.array(self.special, pa.string())).to_numpy(
                zero_copy_only=False
            )
        ] = 1
        return (
            RaggedArray(counts, lengths_to_offsets(list(map(len, pre_tokens_by_piece))))
            .reduced()
            .tolist()
        )


def count_tokens(docs: DataFrame, merges: MergeTable, limit: int = 1024) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full text, and ``over_limit`` (``n_tokens > limit``).

    A null or empty text has zero bytes and zero tokens. Special tokens are not added, but one that
    appears in the text counts as a single token. Rows are processed independently, regardless of their
    IDs, and existing columns with these names are overwritten.
    """

    def make_counter():
        cache = BoundedCache(merges.count_pieces)

        def count_block(texts):
            pieces, piece_indices = split_pieces(texts)
            counts = np.array(cache(pieces), np.int32)
            return pa.array(
                piece_indices.with_values(counts[piece_indices.values]).reduced()
            )

        return count_block

    sizes = {
        "n_bytes": octet_length(sanitized_text()).cast("long"),
        "n_tokens": text_column(make_counter, "long"),
    }
    return docs.withColumns(sizes | {"over_limit": sizes["n_tokens"] > limit})
