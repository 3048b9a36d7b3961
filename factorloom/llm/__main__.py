"""Command line: ``python -m factorloom.llm STEP --input PARQUET --output FOLDER``.

Each step applies one operator to a Parquet table and writes the full result to a directory that must not exist
yet, so steps can be chained in any order. A step's keyword-only parameters become its command-line options.
"""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factorloom.llm import (
    bpe,
    embedding_dedup,
    hard_negatives,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    token_counts,
    token_store,
    toxicity,
    whitening,
)
from factorloom.llm.jobs import TOXICITY_THRESHOLD, read_rows
from factorloom.session import build_session


def drop_toxic(
    docs: DataFrame, output: str, *, labels: str, threshold: float = TOXICITY_THRESHOLD
) -> None:
    """Drop toxic documents using a model trained on LABELS, a Parquet table of doc_id and toxic for a subset."""
    model = toxicity.ToxicityModel.fit(
        toxicity.spans_from_labels(docs, read_rows(docs.sparkSession, labels))
    )
    toxicity.drop_toxic(docs, model, threshold).write.parquet(output)


def drop_repeated_lines(
    docs: DataFrame, output: str, *, min_length: int = 10, min_documents: int = 2
) -> None:
    """Keep lines of at least MIN_LENGTH characters shared by MIN_DOCUMENTS or more documents only in the first."""
    index = line_dedup.LineIndex.build(docs, min_length)
    line_dedup.drop_repeated_lines(docs, index, min_documents).write.parquet(output)


def drop_near_duplicates(
    docs: DataFrame, output: str, *, width: int = 5, threshold: float = 0.8
) -> None:
    """Keep one document per near-duplicate cluster, using a Jaccard THRESHOLD on shingles of WIDTH words."""
    jaccard_join.drop_near_duplicates(docs, width, threshold).write.parquet(output)


def link_vectors(
    vectors: DataFrame, output: str, *, threshold: float = 0.95, recall: float = 0.99
) -> None:
    """Cluster (vec_id, embedding) rows at a cosine similarity THRESHOLD, and flag the rows to keep."""
    embedding_dedup.near_duplicate_vectors(vectors, threshold, recall).write.parquet(
        output
    )


def identify_language(docs: DataFrame, output: str) -> None:
    """Add each document's predicted language, using a model trained on the documents with a known lang."""
    language_id.identify_language(
        docs, language_id.LanguageModel.fit(docs)
    ).write.parquet(output)


def judge_quality(docs: DataFrame, output: str) -> None:
    """Report each document's word counts and tokenizer fertility, and whether it passes the quality filter."""
    quality.judge_quality(quality.measure_quality(docs)).write.parquet(output)


def mix(
    docs: DataFrame,
    output: str,
    *,
    weights: str,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> None:
    """Allocate BUDGET times the total word count across sources by WEIGHTS, in JSON: {"web": 1, "books": 3}."""
    mixing.mix(
        docs, mixing.Mixture(json.loads(weights), budget, max_repeats, seed)
    ).write.parquet(output)


def count_tokens(
    docs: DataFrame,
    output: str,
    *,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 1024,
) -> None:
    """Add each document's byte and token counts, and whether the token count exceeds LIMIT."""
    token_counts.count_tokens(
        docs, token_counts.MergeTable.load(tokenizer), limit
    ).write.parquet(output)


def encode(
    docs: DataFrame, output: str, *, ranks: str = "byte_bpe_50k.tiktoken"
) -> None:
    """Add each document's byte-level BPE token ids, using the vocabulary file RANKS."""
    bpe.encode(docs, bpe.RankVocabulary.load(ranks)).write.parquet(output)


def store_tokens(
    docs: DataFrame,
    output: str,
    *,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 1,
) -> None:
    """Write all token ids as indexed ORC files in doc_id order, with END_ID after each document."""
    token_store.write_tokens(docs, output, tokenizer, end_id=end_id)


def find_secrets(
    docs: DataFrame,
    output: str,
    *,
    ranks: str = "byte_bpe_50k.tiktoken",
    max_chars_per_token: float = 2.0,
) -> None:
    """Add the locations of credentials, and of strings that RANKS tokenizes at MAX_CHARS_PER_TOKEN or fewer."""
    secret_scan.find_secrets(
        docs, bpe.RankVocabulary.load(ranks), max_chars_per_token
    ).write.parquet(output)


def whiten(vectors: DataFrame, output: str, *, components: int = 16) -> None:
    """Add each embedding's projection onto the top principal COMPONENTS, scaled to unit variance."""
    whitening.whiten(
        vectors, whitening.Whitening.fit(vectors, components)
    ).write.parquet(output)


def mine_negatives(
    vectors: DataFrame,
    output: str,
    *,
    anchors: str,
    positives: int = 5,
    negatives: int = 10,
) -> None:
    """Mine training triplets from vec_id, label and embedding, for the rows matching the SQL predicate ANCHORS."""
    config = hard_negatives.Mining(positives, negatives)
    hard_negatives.mine_hard_negatives(vectors, expr(anchors), config).write.parquet(
        output
    )


STEPS = (
    drop_toxic,
    drop_repeated_lines,
    drop_near_duplicates,
    link_vectors,
    identify_language,
    judge_quality,
    mix,
    count_tokens,
    encode,
    store_tokens,
    find_secrets,
    whiten,
    mine_negatives,
)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="the Parquet file or folder to read"
    )
    common.add_argument("--output", required=True, help="a new folder for the result")
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser = argparse.ArgumentParser(
        "factorloom.llm", description="Prepare a text corpus on Spark, step by step."
    )
    subparsers = parser.add_subparsers(required=True, metavar="STEP")
    for step in STEPS:
        subparser = subparsers.add_parser(
            step.__name__, parents=[common], description=step.__doc__, help=step.__doc__
        )
        subparser.set_defaults(step=step)
        for param in inspect.signature(step).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                optional_kwargs = {
                    "default": param.default,
                    "help": "default: %(default)s",
                }
                kwargs = (
                    {"required": True}
                    if param.default is param.empty
                    else optional_kwargs
                )
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}", type=param.annotation, **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    step, path, settings = (options.pop(name) for name in ("step", "input", "conf"))
    spark = build_session(dict(setting.split("=", 1) for setting in settings))
    step(read_rows(spark, path), **options)


if __name__ == "__main__":
    main()
