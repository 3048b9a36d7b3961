"""Byte-level BPE encoding and decoding from a rank file, with a two-tier lookup.

A minimal perfect hash looks up pre-tokens that are already in the vocabulary. The rest are merged from
their bytes, using a linked list of symbols and a min-heap of adjacent pairs keyed by rank. No shuffle is needed.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from factorloom.llm.documents import to_struct_array, text_column
from factorloom.llm.perfect_hash import PerfectHash, hash_keys
from factorloom.llm.pieces import PreTokenizer, make_piecewise_encoder, read_vocabulary
from factorloom.llm.ragged import RaggedArray

# A block's pieces and ids use many times its size in memory, both in the worker and when returned to the JVM.
BLOCK_BYTES, MEMO_BYTES = 2**19, 2**25
DECODE_BATCH_SIZE = 512
REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class RankVocabulary:
    """A mapping of byte strings to ranks, which serve as both token ids and merge priorities."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        by_rank = {rank: token for token, rank in ranks.items()}
        # All unknown ids map to one extra entry after the last rank.
        self._tokens = pa.array(
            [
                by_rank.get(rank, REPLACEMENT_CHAR_BYTES)
                for rank in range(max(by_rank) + 2)
            ],
            pa.binary(),
        )
        keys = hash_keys(ranks)
        self._hash = PerfectHash.build(keys)
        self._rank_in_slot = np.empty(len(ranks), np.int32)
        self._rank_in_slot[self._hash.slots(keys)] = list(ranks.values())

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> RankVocabulary:
        """Load a file with one Base64-encoded token and its rank per line."""
        lines = [
            line.split() for line in read_vocabulary(name, folder).splitlines() if line
        ]
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def whole_ranks(self, words: list[bytes]) -> np.ndarray:
        """Look up the rank of each word, returning -1 for words that are not in the vocabulary."""
        ranks = self._rank_in_slot[self._hash.slots(hash_keys(words))]
        is_token = pc.equal(self._tokens.take(ranks), pa.array(words, pa.binary()))
        return np.where(is_token.to_numpy(zero_copy_only=False), ranks, -1)

    def merged_ranks(self, word: bytes) -> list[int]:
        """Encode a word by merging its lowest-ranked adjacent pair (leftmost on ties) until no pair is a token."""
        size, get_rank = len(word), self._ranks.get
        next_pos = [*range(1, size + 2)]
        prev_pos = [*range(-1, size)]
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_pos[start]
            # Skip stale heap entries, which no longer span exactly two symbols.
            if next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
            if start and (rank := get_rank(word[prev_pos[start] : end])) is not None:
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(word[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))
        ranks, start = [], 0
        while start < size:
            ranks.append(get_rank(word[start : next_pos[start]]))
            start = next_pos[start]
        return ranks

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode each piece to token ids, packed as 32-bit integers."""
        pre_tokenize = PreTokenizer()
        words_by_piece = [
            [word.encode() for word in pre_tokenize(piece)] for piece in pieces
        ]
        word_ranks = iter(
            self.whole_ranks(list(chain.from_iterable(words_by_piece))).tolist()
        )
        encoded = []
        for words in words_by_piece:
            ids = []
            for word, rank in zip(words, word_ranks):
                ids += [rank] if rank >= 0 else self.merged_ranks(word)
            encoded.append(array("i", ids).tobytes())
        return encoded

    def decode_lists(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        unknown_id = len(self._tokens) - 1
        ids = RaggedArray.from_lists(id_lists, null=unknown_id)
        return (
            ids.with_values(np.minimum(ids.values.view(np.uint32), unknown_id))
            .expanded(self._tokens)
            .to_binary()
        )


def encode(docs: DataFrame, vocabulary: RankVocabulary) -> DataFrame:
    """Add a ``token_ids`` column with the ids of the full text. Null or empty text gives an empty array.

    Special-token strings are encoded as ordinary text. Each row is encoded independently,
    regardless of its id, and an existing ``token_ids`` column is overwritten.
    """
    ids = text_column(
        lambda: make_piecewise_encoder(vocabulary.encode_pieces, MEMO_BYTES),
        "array<int>",
        BLOCK_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode(docs: DataFrame, vocabulary: RankVocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A null or empty array gives empty bytes.

    The output is binary because an array may end partway through a character. Null and out-of-vocabulary
    ids decode to U+FFFD, the replacement character. An existing ``decoded`` column is overwritten.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), DECODE_BATCH_SIZE):
                yield vocabulary.decode_lists(
                    id_lists[start : start + DECODE_BATCH_SIZE]
                )

    return docs.withColumn(
        "decoded",
        arrow_udf(decode_batches, "binary")(col("token_ids").cast("array<int>")),
    )


def round_trip(
    docs: DataFrame, vocabulary: RankVocabulary, packed: bool = False
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, in one Python worker instead of two.

    With ``packed``, ``token_ids`` is a binary column of little-endian unsigned 32-bit integers.
    """

    def make_transform():
        encode_texts = make_piecewise_encoder(vocabulary.encode_pieces, MEMO_BYTES)

        def encode_and_decode(texts):
            id_lists = encode_texts(texts)
            ids = RaggedArray.from_lists(id_lists).to_binary() if packed else id_lists
            return to_struct_array(
                token_ids=ids, decoded=vocabulary.decode_lists(id_lists)
            )

        return encode_and_decode

    result = text_column(
        make_transform,
        f"token_ids {'binary' if packed else 'array<int>'}, decoded binary",
        BLOCK_BYTES,
    )
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )
