"""Tokenize a block of texts into hashed features for a tagger, and convert token tags to and from character spans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.documents import to_struct_array
from factorloom.llm.ragged import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_offsets,
    hash_integers,
)
from factorloom.llm.words import fold_characters

BLOCK_BYTES = 2**20
STEM_LENGTHS, ENDING_LENGTH = (3, 4, 6), 4
# Feature value for each template, in order: word, stems, suffix, previous word, next word.
TEMPLATE_STRENGTHS = np.array([1, 0.5, 1, 1, 0.4, 0.2, 0.2])
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


class Tokens:
    """Lowercased, hashed tokens of a block of texts. A token is a run of letters, marks and digits."""

    def __init__(self, texts: pa.StringArray):
        code_points, self._origins = fold_characters(texts, "LMN")
        boundaries = 1 + np.flatnonzero(np.diff(code_points > 0))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self._origins)
        self._powers = np.cumprod(np.full(len(code_points), GOLDEN_GAMMA))
        self._sums = np.cumsum(code_points * self._powers)
        self.words = self._hashes(self.starts, self.ends, 0)

    def _hashes(self, starts: np.ndarray, ends: np.ndarray, salt: int) -> np.ndarray:
        """Compute position-independent polynomial hashes of substrings from prefix sums."""
        inverse_power = np.uint64(pow(int(GOLDEN_GAMMA), -len(self._powers), 2**64))
        shifted = (self._sums[ends - 1] - self._sums[starts - 1]) * self._powers[
            len(self._powers) - starts
        ]
        return hash_integers(shifted * inverse_power + salt)

    def by_text(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.bounds)

    def forms(self) -> list[np.ndarray]:
        """Return the word hashes, followed by the stem (prefix) hashes for each of ``STEM_LENGTHS``."""
        stems = (
            self._hashes(self.starts, np.minimum(self.starts + n, self.ends), n)
            for n in STEM_LENGTHS
        )
        return [self.words, *stems]

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and next word hashes for each token, with 0 at text boundaries."""
        prev_words = np.append(np.uint64(0), self.words)
        next_words = np.append(self.words, np.uint64(0))
        prev_words[self.bounds], next_words[self.bounds] = 0, 0
        return prev_words[:-1], next_words[1:]

    def features(self) -> np.ndarray:
        """Return one row of feature hashes per entry in ``TEMPLATE_STRENGTHS``."""
        suffixes = self._hashes(
            np.maximum(self.ends - ENDING_LENGTH, self.starts), self.ends, 1
        )
        prev_words, next_words = self.neighbours()
        return np.stack(
            [
                *self.forms(),
                suffixes,
                prev_words * GOLDEN_GAMMA,
                next_words * GOLDEN_GAMMA * GOLDEN_GAMMA + GOLDEN_GAMMA,
            ]
        )

    def spans(self, tags: np.ndarray) -> pa.ListArray:
        """Merge each text's consecutive tagged tokens into zero-based, end-exclusive character spans."""
        continues_span = np.zeros(len(tags) + 1, bool)
        continues_span[1:-1] = tags[:-1] & tags[1:]
        continues_span[self.bounds] = False
        starts = self.by_text(self.starts).where(tags & ~continues_span[:-1])
        text_starts = self._origins[starts.owners()] + 1
        offsets = {
            "start": starts.values - text_starts,
            "end": self.ends[tags & ~continues_span[1:]] - text_starts,
        }
        return starts.with_values(
            to_struct_array(**{k: v.astype(np.int32) for k, v in offsets.items()})
        ).to_lists()

    def inside(self, spans: pa.ListArray) -> np.ndarray:
        """Return a mask of the tokens that overlap a span in their text."""
        text_indices = pc.list_parent_indices(spans).to_pylist()
        char_mask = np.zeros(self._origins[-1], bool)
        for text_index, span in zip(text_indices, spans.flatten().to_pylist()):
            if span and None not in (span["start"], span["end"]):
                text_mask = char_mask[
                    self._origins[text_index] + 1 : self._origins[text_index + 1]
                ]
                text_mask[max(span["start"], 0) : max(span["end"], 0)] = True
        n_covered = lengths_to_offsets(char_mask)
        return n_covered[self.ends] > n_covered[self.starts]
