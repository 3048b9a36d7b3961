"""Test token encoding, decoding, counting and storage against the reference tokenizer libraries."""

import hashlib
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from factorloom.llm import bpe, jobs, token_store
from factorloom.llm.pieces import split_pieces, make_piecewise_encoder, read_vocabulary
from factorloom.llm.token_counts import MergeTable, count_tokens
from factorloom.sources.tables import resolve_hadoop_path
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_long_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_pandas

FRAGMENTS = [
    *" \n\t.,'s1é東\xa0 　́",
    "  ",
    "the",
    "ing",
    "'ll",
    "aa",
    "İ",
    "Σ",
    "<|endoftext|>",
]
tricky_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.RankVocabulary.load()


@pytest.fixture(scope="module")
def merges():
    return MergeTable.load()


@pytest.fixture(scope="module")
def rank_encoder():
    return brute_force.build_tiktoken_encoder()


@pytest.fixture(scope="module")
def tiny_texts(tiny_dir):
    return (
        pd.read_parquet(f"{tiny_dir}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )


@pytest.fixture(scope="module")
def jumbled_texts():
    rng = random.Random(5)
    return [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(FRAGMENTS, k=12)) for _ in range(1500)),
    ]


@settings(deadline=None)
@given(texts=tricky_texts)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, rank_encoder, texts):
    ids = make_piecewise_encoder(vocabulary.encode_pieces)(pa.array(texts))
    assert ids.to_pylist() == list(map(rank_encoder.encode_ordinary, texts))


def test_encoding_matches_tiktoken_with_alternate_rank_file(jumbled_texts):
    rank_file = "byte_bpe_multi_50k.tiktoken"
    ids = make_piecewise_encoder(bpe.RankVocabulary.load(rank_file).encode_pieces)(
        pa.array(jumbled_texts)
    )
    assert ids.to_pylist() == list(
        map(
            brute_force.build_tiktoken_encoder(rank_file).encode_ordinary, jumbled_texts
        )
    )


@pytest.mark.parametrize("room", [0, 50_000])
def test_encoder_returns_same_ids_when_cache_is_full(
    vocabulary, rank_encoder, jumbled_texts, room
):
    encode_texts = make_piecewise_encoder(vocabulary.encode_pieces, room)
    texts = pa.array(jumbled_texts)
    ids = pa.concat_arrays(
        [encode_texts(texts[start : start + 50]) for start in range(0, len(texts), 50)]
    )
    assert ids.to_pylist() == list(map(rank_encoder.encode_ordinary, jumbled_texts))


def test_whole_token_lookup_returns_only_exact_matches(vocabulary, rank_encoder):
    tokens = rank_encoder.decode_tokens_bytes(range(rank_encoder.n_vocab))
    assert vocabulary.whole_ranks(tokens).tolist() == list(range(len(tokens)))
    assert set(vocabulary.whole_ranks([token + b"\xff\xfe" for token in tokens])) == {
        -1
    }


def test_edge_case_texts_are_encoded_counted_and_decoded(
    spark, vocabulary, merges, rank_encoder
):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[4], make_long_text()]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(None if text == "" else 7, text) for text in texts]
        )
    )
    actual = (
        count_tokens(
            bpe.decode(bpe.encode(docs, vocabulary), vocabulary), merges, limit=1
        )
        .toArrow()
        .to_pydict()
    )
    assert actual["text"] == texts and set(actual["row"]) == {"mine"}
    assert actual["token_ids"] == [
        rank_encoder.encode_ordinary(text or "") for text in texts
    ]
    assert actual["decoded"] == [(text or "").encode() for text in texts]
    assert actual["n_bytes"] == list(map(len, actual["decoded"]))
    expected = [
        *brute_force.encode_with_reference_tokenizer("byte_bpe_50k.json", texts[:-1]),
        actual["token_ids"][-1],
    ]
    assert actual["n_tokens"] == list(map(len, expected))
    assert actual["over_limit"] == [len(ids) > 1 for ids in expected]


def test_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    token_ids_df = spark.createDataFrame(
        [([64, -1, None, 10**6, 65],), (None,), ([],)], "token_ids array<long>"
    ).coalesce(1)
    assert [
        row.decoded.decode() for row in bpe.decode(token_ids_df, vocabulary).collect()
    ] == ["a���b", "", ""]


def test_empty_input_produces_no_tokens(spark, vocabulary, merges, tmp_path):
    empty_df = create_documents_df(spark, [])
    assert (
        count_tokens(
            bpe.decode(bpe.encode(empty_df, vocabulary), vocabulary), merges
        ).collect()
        == []
    )
    token_store.write_tokens(empty_df, str(tmp_path))
    assert token_store.read_tokens(spark, str(tmp_path)).collect() == []


def test_token_counts_match_reference_tokenizer(merges, jumbled_texts):
    pieces, positions = split_pieces(pa.array(jumbled_texts))
    counts = positions.with_values(
        np.array(merges.count_pieces(pieces))[positions.values]
    ).reduced()
    assert counts.tolist() == list(
        map(
            len,
            brute_force.encode_with_reference_tokenizer(
                "byte_bpe_50k.json", jumbled_texts
            ),
        )
    )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable.load("word_bpe_49k.json")
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.RankVocabulary({b"a": 0})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_store_piecewise_encoding_matches_reference_tokenizer(
    name, jumbled_texts
):
    texts = [
        *jumbled_texts,
        *(f" {letter}x{letter} a{letter}" for letter in token_store.PLAIN_LETTERS),
    ]
    encode = token_store.make_text_encoder(read_vocabulary(name))
    assert encode.__name__ != "whole"
    assert encode(
        pa.array(texts)
    ).to_pylist() == brute_force.encode_with_reference_tokenizer(name, texts)


@pytest.mark.parametrize("change", ["added token", "normalizer", "prefix space"])
def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding(change):
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    text = "I left New York."
    if change == "added token":
        tokenizer.add_tokens(["New York"])
    elif change == "normalizer":
        tokenizer.normalizer = normalizers.Replace("New York", "town")
    else:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encode = token_store.make_text_encoder(tokenizer.to_str().encode())
    assert encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_token_store_orders_duplicate_ids_independently_of_input_order(spark, tmp_path):
    rows = [(1, "one"), (1, "two words"), (1, "and three more")]
    orders = []
    for name, input_rows in (("forth", rows), ("back", rows[::-1])):
        token_store.write_tokens(
            create_documents_df(spark, input_rows), str(tmp_path / name)
        )
        orders.append(
            token_store.read_tokens(spark, str(tmp_path / name))
            .toArrow()
            .sort_by("start")["n_tokens"]
        )
    assert orders[0] == orders[1] and sorted(orders[0].to_pylist()) == [2, 3, 4]


def test_token_store_writes_edge_case_rows_in_id_order(spark, tmp_path):
    rows = [(50 - 7 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows = [(None, "no id"), (3, "twice"), (3, "twice"), *rows]
    token_store.write_tokens(
        with_conflicting_columns(
            create_documents_df(spark, [*rows, (-99, make_long_text())])
        ),
        str(tmp_path),
    )
    actual = (
        token_store.read_tokens(spark, str(tmp_path))
        .toArrow()
        .sort_by("start")
        .to_pydict()
    )

    doc_ids, texts = zip(*sorted(rows[1:]), rows[0])
    line_tokens, *doc_tokens = brute_force.encode_with_reference_tokenizer(
        "word_bpe_49k.json", [make_long_text().split("\n")[0], *texts]
    )
    expected = [
        [*tokens, 1]
        for tokens in [line_tokens * (make_long_text().count("\n") + 1), *doc_tokens]
    ]
    assert actual["doc_id"] == [-99, *doc_ids] and actual["token_ids"] == expected
    assert actual["n_tokens"] == list(map(len, expected))
    assert actual["start"] == np.cumsum([0, *actual["n_tokens"]])[:-1].tolist()
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_tokens(create_documents_df(spark, rows), str(tmp_path))


def test_orc_files_have_stripes_rle_row_indexes_and_bloom_filters(
    spark, tmp_path, capsys
):
    rng = random.Random(6)
    n_documents = 2500 * spark.sparkContext.defaultParallelism
    docs = create_documents_df(
        spark, [(2 * i, generate_text(rng, 3)) for i in range(n_documents)]
    )
    token_store.write_tokens(docs, str(tmp_path), stripe_bytes=2**12)
    orc = spark._jvm.org.apache.orc
    largest_file = max(
        (tmp_path / "shards").glob("*.orc"), key=lambda file: file.stat().st_size
    )
    options = orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc.OrcFile.createReader(
        resolve_hadoop_path(spark, str(largest_file))[1], options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    id_streams = {
        stream.getKind().name()
        for stream in footer.getStreamsList()
        if stream.getColumn() == 1
    }
    assert len(reader.getStripes()) > 1 and reader.getRowIndexStride() == 1000
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= id_streams
    assert {
        encoding.getKind().name() for encoding in list(footer.getColumnsList())[1:]
    } == {"DIRECT_V2"}

    filtered_df = token_store.read_tokens(spark, str(tmp_path)).where("doc_id = 1234")
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(doc_id,1234)" in plan
        and ") Exchange" not in plan
        and filtered_df.count() == 1
    )


def test_codec_and_count_reports_match_tiktoken(
    spark, tiny_dir, tiny_texts, rank_encoder
):
    ids = [np.array(rank_encoder.encode_ordinary(text), "<u4") for text in tiny_texts]
    codec, counts = (
        to_pandas(job(spark, tiny_dir)).sort_values("doc_id")
        for job in (jobs.bpe_codec, jobs.token_counts)
    )
    assert codec.ids_sha256.tolist() == [
        hashlib.sha256(tokens).hexdigest() for tokens in ids
    ]
    assert codec.decoded_sha256.tolist() == [
        hashlib.sha256(text.encode()).hexdigest() for text in tiny_texts
    ]
    assert codec.n_tokens.tolist() == counts.n_tokens.tolist() == list(map(len, ids))
    assert (counts.over_limit == (counts.n_tokens > 1024)).all()


def test_token_file_report_has_expected_checksums_and_offsets(
    spark, tiny_dir, tiny_texts
):
    ids = [
        np.array([*tokens, 1], "<u4")
        for tokens in brute_force.encode_with_reference_tokenizer(
            "word_bpe_49k.json", tiny_texts
        )
    ]
    report = to_pandas(jobs.token_files(spark, tiny_dir)).sort_values("doc_id")
    assert report.ids_crc32.tolist() == list(map(zlib.crc32, ids))
    assert report.start.tolist() == np.cumsum([0, *map(len, ids)])[:-1].tolist()
