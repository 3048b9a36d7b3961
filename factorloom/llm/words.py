"""Vectorized helpers for splitting a block of texts into words or characters."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from factorloom.llm.ragged import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_offsets,
    hash_integers,
)

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))


def to_python_list(strings: pa.Array) -> list:
    """Convert an Arrow array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, RaggedArray]:
    """Split on ASCII whitespace and return the dictionary of distinct words and each text's indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = RaggedArray(
        encoded.indices.to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().to_numpy()),
    )
    empty_id = encoded.dictionary.index("").as_py()
    return encoded.dictionary, (
        word_ids if empty_id < 0 else word_ids.where(word_ids.values != empty_id)
    )


def hash_words(texts: pa.StringArray) -> RaggedArray:
    """A 64-bit hash of each of the same words. One of up to 16 bytes is read as two integers and mixed."""
    data, bounds = RaggedArray.from_bytes(texts)
    in_word = np.pad(~is_ascii_space(data), 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    sizes = ends - starts
    uint64_view = np.ndarray(len(data) + 8, "<u8", np.pad(data, (0, 16)), strides=[1])
    head, tail = (
        uint64_view[starts + offset]
        & BYTE_PREFIX_MASKS.take(sizes - offset, mode="clip")
        for offset in (0, 8)
    )
    hashes = hash_integers(
        hash_integers(head) + tail + sizes.view(np.uint64) * GOLDEN_GAMMA
    )
    long_words = zip(starts[sizes > 16].tolist(), ends[sizes > 16].tolist())
    hashes[sizes > 16] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in long_words),
        np.uint64,
    )
    return RaggedArray(hashes, np.searchsorted(starts, bounds))


def window_hashes(words: RaggedArray, width: int) -> tuple[RaggedArray, np.ndarray]:
    """Hash the ``width``-word window starting at each word; also return a mask of windows that fit within their text."""
    n_words = len(words.values)
    n_remaining = np.repeat(words.bounds[1:], words.lengths) - np.arange(n_words)
    hashes = words.values.copy()
    for step in range(1, min(width, n_words)):
        head = hashes[:-step]
        np.copyto(
            head,
            head * GOLDEN_GAMMA + words.values[step:],
            where=n_remaining[:-step] > step,
        )
    return words.with_values(hash_integers(hashes)), n_remaining >= width


def fold_characters(texts: pa.StringArray, categories: str) -> RaggedArray:
    """Return each text's lowercased code points, zero-padded at both ends, with 0 for those outside ``categories``.

    ``categories`` holds the first letters of Unicode general categories. Character ``i`` is at position ``i + 1``.
    """
    strings = to_python_list(texts)
    code_points = np.frombuffer(
        "".join([f" {text} " for text in strings]).encode("utf-32-le"), np.uint32
    )
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lowercase_table = np.zeros(alphabet[-1] + 1, np.uint32)
    for character in map(chr, alphabet):
        if unicodedata.category(character)[0] in categories:
            lowercase_table[ord(character)] = ord(character.lower()[0])
    return RaggedArray(
        lowercase_table.take(code_points),
        lengths_to_offsets([len(text) + 2 for text in strings]),
    )
