"""Naive reference implementations of the corpus operators, plus third-party tokenizers, used as test oracles."""

import base64
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer

from factorloom.llm.pieces import SPLIT_PATTERN, read_vocabulary


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_tiktoken_encoder(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = map(bytes.split, read_vocabulary(name).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_reference_tokenizer(name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary(name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def compute_degrees_and_components(
    ids: list[int], adjacency: np.ndarray
) -> dict[int, tuple[int, int]]:
    """Map each id to (degree, smallest id in its connected component). The adjacency diagonal must be false."""
    component = {}
    for root in np.argsort(ids):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in component:
                component[node] = ids[root]
                frontier += list(np.flatnonzero(adjacency[node]))
    return {
        ids[node]: (int(adjacency[node].sum()), component[node])
        for node in range(len(ids))
    }


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard_adjacency(sets: list[set], threshold: str) -> np.ndarray:
    inverted_index = defaultdict(list)
    adjacency = np.zeros((len(sets), len(sets)), bool)
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    for i, members in enumerate(sets):
        for j, overlap in Counter(
            j for member in members for j in inverted_index[member]
        ).items():
            adjacency[i, j] = denominator * overlap >= numerator * (
                len(members) + len(sets[j]) - overlap
            )
        for member in members:
            inverted_index[member].append(i)
    return adjacency | adjacency.T


def cosine_adjacency(vectors, threshold: float) -> np.ndarray:
    vectors = np.array(vectors, np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors @ vectors.T >= threshold) & ~np.eye(len(vectors), dtype=bool)


def compute_mix_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    """Allocate the budget by weight, repeatedly clamping sources to their caps and redistributing the remainder."""
    fixed_targets = {source: 0 for source in sizes if not weights[source]}
    caps = {source: max_repeats * size for source, size in sizes.items()}
    while True:
        remaining, active = (
            budget * sum(sizes.values()) - sum(fixed_targets.values()),
            sizes.keys() - fixed_targets.keys(),
        )
        targets = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in active)
            for source in active
        }
        capped = {
            source: caps[source] for source in active if targets[source] > caps[source]
        }
        if not capped:
            return fixed_targets | targets
        fixed_targets |= capped


def is_finite(vector) -> bool:
    return vector is not None and all(
        value is not None and math.isfinite(value) for value in vector
    )


def compute_whitening_report(vectors: list[tuple], n_components: int) -> pd.DataFrame:
    """Compute the whitening report for (id, integer vector) rows with a dense eigensolver.

    Each component's sign is chosen so that its largest-magnitude entry is positive.
    """
    ids = [vec_id for vec_id, _ in vectors]
    points = np.array([vector for _, vector in vectors])
    unique_points = np.unique(points, axis=0)
    n = len(unique_points)
    offsets = len(unique_points) * points - unique_points.sum(axis=0)
    variances, components = np.linalg.eigh(
        np.cov((unique_points - unique_points[0]).T, bias=True)
    )
    frames = []
    for rank, variance, component in zip(
        range(1, n_components + 1), variances[::-1], components.T[::-1]
    ):
        whitened = (
            offsets / n @ component * np.sign(max(component, key=abs)) / variance**0.5
        )
        columns = {
            "vec_id": ids,
            "component": rank,
            "n": n,
            "deviation": (offsets**2).sum(axis=1),
        }
        frames.append(
            pd.DataFrame(
                columns
                | {"whitened": whitened, "explained": variance / variances.sum()}
            )
        )
    return pd.concat(frames).assign(identity_error=0.0)


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    secrets = []
    for kind, pattern, group, min_length in rules:
        matches = re.finditer(pattern, text or "")
        secrets += [
            (kind, *match.span())
            for match in matches
            if len(match[group]) >= min_length
        ]
    return sorted(secrets, key=lambda secret: secret[1])


def mine_triplets(
    rows: list[tuple], is_anchor, n_positives: int = 5, n_negatives: int = 10
) -> list[tuple]:
    """Mine triplets from (id, label, vector) rows, scoring every row against every anchor with Python integers."""
    rows = [row for row in rows if None not in row[:2] and is_finite(row[2])]
    rows, triplets = [
        (vec_id, label, tuple(math.floor(256 * x) for x in vector))
        for vec_id, label, vector in rows
    ], []
    for anchor_id, anchor_label, anchor in {row for row in rows if is_anchor(row[0])}:
        scored = [
            (vec_id, label, sum(a * b for a, b in zip(anchor, vector)))
            for vec_id, label, vector in rows
        ]
        scored.sort(key=lambda row: (-row[2], row[0]))
        positives = [
            row for row in scored if row[1] == anchor_label and row[0] != anchor_id
        ]
        for positive_id, _, score in positives[:n_positives]:
            negatives = [
                row
                for row in scored
                if row[1] != anchor_label and 30 * score <= 100 * row[2] <= 90 * score
            ]
            ranked = enumerate(negatives[:n_negatives], 1)
            triplets += [
                (anchor_id, positive_id, rank, row[0], score, row[2])
                for rank, row in ranked
            ]
    return sorted(triplets)


def deduplicate_lines(texts: dict[int, str | None]) -> dict[int, list[str]]:
    """Return each document's lines, dropping long lines that also occur in a document with a smaller id."""
    first_doc_ids, deduped = {}, {}
    for doc_id in sorted(texts):
        lines = [
            (line, line.encode().strip().lower().decode())
            for line in (texts[doc_id] or "").split("\n")
        ]
        deduped[doc_id] = [
            line
            for line, key in lines
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
    return deduped


def count_hashed_ngrams(text: str, bits: int) -> np.ndarray:
    """Count the hashed character 1-, 2- and 3-grams around each letter, encoding word boundaries as 0."""
    codes = [ord(char.lower()[0]) * char.isalpha() for char in f" {text} "]
    counts = np.zeros(2**bits)
    multiplier, modulus = 0x9E3779B1, 2**32
    for prev_code, code, next_code in zip(codes, codes[1:], codes[2:]):
        unigram = code * multiplier % modulus
        bigram = ((unigram ^ unigram >> 15) + (next_code + 1) * multiplier) % modulus
        bigram = (bigram ^ bigram >> 13) * multiplier % modulus
        for ngram in (
            unigram,
            bigram,
            ((bigram ^ bigram >> 15) + prev_code + 1) * multiplier % modulus,
        ):
            counts[ngram >> 32 - bits] += code > 0
    return counts


def tag_marginals(emissions: list[float], coupling: float) -> np.ndarray:
    tag_sequences = np.array(list(product([0, 1], repeat=len(emissions))))
    weights = np.exp(
        tag_sequences @ emissions
        + coupling * (tag_sequences[:, 1:] & tag_sequences[:, :-1]).sum(axis=1)
    )
    return weights @ tag_sequences / weights.sum()


def quality_counts(text: str | None) -> list[int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return [
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]
