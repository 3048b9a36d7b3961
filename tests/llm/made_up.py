"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "score",
    "key",
    "item",
    "count",
    "rank",
    "size",
    "lines",
    "copies",
    "n_tokens",
    "a.b c",
]

# Synthetic edge cases for tokenizers and splitters; some are deliberately garbled.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "  two  words  ",
    "It's they'll we've I'd don't 'tis 'S ''s",
    "a\N{NO-BREAK SPACE} b\N{IDEOGRAPHIC SPACE} \n c\x85 d\N{LINE SEPARATOR}\n\ne\x1c f\N{EM SPACE}\N{EM SPACE}g",
    "Ends in spaces.  \n\n",
    "e.g., www.example.com,,, 3.14159 1,000,000 ...",
    "İstanbul ΟΔΟΣ Straße e\N{COMBINING ACUTE ACCENT}te\N{COMBINING ACUTE ACCENT} .\N{COMBINING DOT BELOW} ǅ ﬁn",
    "東京は日本の首都です。 مرحبا بالعالم नमस्ते 🙂🙂 👩‍👩‍👧",
    "nul\x00byte \x7f � \U000e0001 \U0003d000x \U000323b0",
    "before<|endoftext|>after  <|endoftext|>  <|startoftext|><|endoftext|> <|endoftext",
    "a" * 5001 + " " + "ab" * 3000 + " " * 2000 + "!" * 777 + "0" * 333,
]


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba de ki lo mu ra se ti vo zan el or",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a near-duplicate of the text with words randomly replaced, deleted or inserted."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        should_insert = rng.random() < 0.8 or len(words) < 2
        words[position : position + rng.randint(0, 1)] = [
            f"x{rng.getrandbits(30)}"
        ] * should_insert
    return " ".join(words)


def make_long_text() -> str:
    """Return a text that exceeds every block size."""
    return "\n".join([generate_text(random.Random(0), 70_000)] * 11)


def create_documents_df(spark, rows, n_partitions: int = 2) -> DataFrame:
    """Create a cached DataFrame from (doc_id, text, lang, source) rows; lang and source default to null."""
    padded = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(padded, n_partitions), DOCUMENT_SCHEMA
    ).cache()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])
