"""End-to-end tests of the CLI steps, using one step's output as the next step's input."""

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from factorloom.llm import __main__ as command_line
from factorloom.llm.token_store import read_tokens
from tests.llm import brute_force
from tests.llm.made_up import generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a step on a table under ``tmp_path`` and writes to ``tmp_path / step``."""
    rng = random.Random(15)
    # "grobnik" is a made-up insult.
    texts = [
        f"{generate_text(rng, 60)} {'grobnik' if n < 30 else 'ba'} {generate_text(rng, 60)}"
        for n in range(150)
    ]
    texts += [f"{texts[40]} more", "one\nfooter", "two\nfooter"]
    docs = pd.DataFrame({"doc_id": range(len(texts)), "text": texts, "lang": "aa"})
    docs.assign(
        source=docs.doc_id.map(lambda n: "web" if n < 151 else "books")
    ).to_parquet(tmp_path / "documents")
    pd.DataFrame({"doc_id": range(150), "toxic": [1] * 30 + [0] * 120}).to_parquet(
        tmp_path / "labels"
    )

    def run_step(step, table, *options):
        command_line.main(
            [
                step,
                "--input",
                str(tmp_path / table),
                "--output",
                str(tmp_path / step),
                *options,
            ]
        )
        return tmp_path / step

    return run_step


def test_pipeline_from_raw_text_to_token_ids(run, tmp_path):
    run("drop_toxic", "documents", "--labels", str(tmp_path / "labels"))
    run("drop_repeated_lines", "drop_toxic", "--min-length", "6")
    deduped = pd.read_parquet(run("drop_near_duplicates", "drop_repeated_lines"))
    assert sorted(deduped.doc_id) == [*range(30, 150), 151, 152]
    run(
        "mix", "drop_near_duplicates", "--weights", '{"books": 1}', "--max-repeats", "3"
    )
    run("encode", "mix")
    result = pd.read_parquet(run("count_tokens", "encode", "--limit", "1"))
    assert Counter(zip(result.text, result.over_limit)) == {
        ("one\nfooter", True): 3,
        ("two", False): 3,
    }
    assert list(map(list, result.token_ids)) == list(
        map(brute_force.build_tiktoken_encoder().encode_ordinary, result.text)
    )


def test_reports_and_token_store_cover_all_rows(spark, run, tmp_path):
    assert (
        list(pd.read_parquet(run("identify_language", "documents")).nearest)
        == ["aa"] * 153
    )
    assert sorted(
        pd.read_parquet(run("judge_quality", "documents")).query("base_failed").doc_id
    ) == [151, 152]
    stored = read_tokens(
        spark, str(run("store_tokens", "documents", "--end-id", "7"))
    ).collect()
    assert [row.token_ids[-1] for row in stored] == [7] * 153
    vectors = pd.DataFrame(
        {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [2.0, 0.0], [0.0, 1.0]]}
    )
    vectors.to_parquet(tmp_path / "vectors")
    assert sorted(
        pd.read_parquet(run("link_vectors", "vectors")).query("kept").vec_id
    ) == [1, 3]


def test_step_fails_on_existing_output_or_missing_options(run):
    run("count_tokens", "documents")
    with pytest.raises(AnalysisException, match="already exists"):
        run("count_tokens", "documents")
    with pytest.raises(SystemExit):
        run("mix", "documents")


def test_find_secrets_whiten_and_mine_negatives_steps(spark, tmp_path):
    # The password is a dummy value.
    columns = {
        "text": ["password=not-a-real-one", "", None],
        "vec_id": [0, 1, 2],
        "label": ["a", "a", "b"],
    }
    pd.DataFrame(
        columns | {"embedding": [[1.0, 0.0], [1.0, 0.5], [0.5, 1.0]]}
    ).to_parquet(tmp_path / "rows")
    steps = {
        "find_secrets": [],
        "whiten": ["--components", "1"],
        "mine_negatives": ["--anchors", "vec_id = 0"],
    }
    for step, options in steps.items():
        command_line.main(
            [
                step,
                "--input",
                str(tmp_path / "rows"),
                "--output",
                str(tmp_path / step),
                *options,
            ]
        )
    scanned, whitened, triplets = (pd.read_parquet(tmp_path / step) for step in steps)
    assert scanned.secrets.map(len).tolist() == [1, 0, 0] and whitened.whitened.map(
        len
    ).tolist() == [1, 1, 1]
    assert triplets.values.tolist() == [[0, 1, 1, 2, 2**16, 2**15]]
