"""Split texts at guaranteed token boundaries so that a task tokenizes each distinct piece only once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from factorloom.llm.ragged import RaggedArray
from factorloom.llm.words import is_ascii_space, to_python_list

# The pre-tokenization regex used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The last two UTF-8 bytes of every non-ASCII whitespace character; the highest is U+3000.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(c).encode()[-2:], "big")
    for c in range(128, 0x3001)
    if chr(c).isspace()
]
CACHE_BYTES = 96 * 2**20
CACHE_ENTRY_BYTES = 120


def read_vocabulary(name: str | os.PathLike, folder: str | None = None) -> bytes:
    """Read a vocabulary file. A relative name is resolved against ``folder``, falling back to ``$TOKENIZER_DIR``.

    The content is serialized with the job, so executors do not need a local copy of the file.
    """
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


def split_pieces(texts: pa.StringArray) -> tuple[list[str], RaggedArray]:
    """Split and dictionary-encode texts, returning the distinct pieces and each text's indices into them.

    A new piece starts at a run of whitespace, or at a period or comma that follows an ASCII letter.
    ``SPLIT_PATTERN`` always ends a match there, so splitting does not change the matches on either side.
    """
    data, text_offsets = RaggedArray.from_bytes(texts)
    is_space = is_ascii_space(data)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1] | is_punctuation[1:] & is_letter[:-1]
    after_multibyte = 1 + np.flatnonzero(is_start[1:] & (data > 127))
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_start[after_multibyte[np.isin(suffixes, UNICODE_SPACE_SUFFIXES)]] = False
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    encoded = (
        RaggedArray(data, offsets).to_binary().view(pa.string()).dictionary_encode()
    )
    return to_python_list(encoded.dictionary), RaggedArray(
        encoded.indices.to_numpy(), np.searchsorted(offsets, text_offsets)
    )


class PreTokenizer:
    """Splits a piece by ``SPLIT_PATTERN``, first isolating special tokens as separate pre-tokens."""

    def __init__(self, special_tokens: Sequence[str] = ()):
        # Unlike Python's re, this regex engine uses the same Unicode tables as the tokenizer libraries.
        self._splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, piece: str) -> list[str]:
        if piece.removeprefix(" ").isalpha():
            return [piece]
        pre_tokens = []
        for i, part in enumerate(self._special.split(piece)):
            pre_tokens += (
                [part]
                if i % 2
                else [match for match, _ in self._splitter.pre_tokenize_str(part)]
            )
        return pre_tokens


class BoundedCache:
    """Calls ``compute`` on cache misses and stores the results, up to an estimated ``room`` bytes.

    Entries are never evicted: frequent strings tend to appear early, so they are cached first.
    """

    def __init__(
        self, compute: Callable[[list[str]], Sequence], room: int = CACHE_BYTES
    ):
        self._compute = compute
        self._room = room
        self._known = {}

    def __call__(self, keys: list[str]) -> list:
        results = list(map(self._known.get, keys))
        missing_indices = [i for i, result in enumerate(results) if result is None]
        missing_keys = [keys[i] for i in missing_indices]
        computed = self._compute(missing_keys) if missing_keys else []
        for i, result in zip(missing_indices, computed):
            results[i] = result
        required_bytes = CACHE_ENTRY_BYTES * len(missing_keys) + 4 * sum(
            map(len, missing_keys)
        )
        if required_bytes <= self._room:
            self._known.update(zip(missing_keys, computed))
            self._room -= required_bytes
        return results


def make_piecewise_encoder(
    encode_pieces: Callable[[list[str]], list[bytes]], room: int = CACHE_BYTES
) -> Callable[[pa.StringArray], pa.ListArray]:
    """Build a cached text encoder from ``encode_pieces``, which returns each piece's token IDs as int32 bytes."""
    cache = BoundedCache(encode_pieces, room)

    def encode_texts(texts):
        pieces, piece_indices = split_pieces(texts)
        return piece_indices.expanded(
            pa.array(cache(pieces), pa.binary()), np.int32
        ).to_lists()

    return encode_texts
