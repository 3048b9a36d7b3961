import random
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, make_near_duplicate, generate_text
from tests.support import Stopped, to_pandas, inject_write_failure, stored

DOCUMENT_DTYPES = {
    "doc_id": "Int64",
    "text": "string",
    "lang": "string",
    "source": "string",
}


def write_corpus(data_dir, rows, labels) -> list[str]:
    docs = pd.DataFrame(rows, columns=list(DOCUMENT_DTYPES)).astype(DOCUMENT_DTYPES)
    docs = docs.assign(
        n_chars=docs.text.str.len(), score=1.5, n_dropped=-1, row=0, given=0
    )
    docs.to_parquet(data_dir / "documents.parquet")
    pd.DataFrame(labels, columns=["doc_id", "toxic"]).astype("Int64").to_parquet(
        data_dir / "labels.parquet"
    )
    return list(docs)


def test_pipeline_chains_stages_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    rng = random.Random(15)
    # "grobnik" is a synthetic toxic word.
    texts = [
        f"{generate_text(rng, 60)} {'grobnik' if n < 30 else 'ba'} {generate_text(rng, 60)}"
        for n in range(200)
    ]
    texts += [
        texts[40],
        make_near_duplicate(rng, texts[41], 1),
        *(f"{generate_text(rng, 50)}\nThe same footer" for _ in range(2)),
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 200_000)]
    rows = [
        (n, text, ["aa", None][n % 2], ["web", "books", None][n % 3])
        for n, text in enumerate(texts)
    ]
    rows += [rows[50], (None, "no id", None, None)]
    columns = write_corpus(tmp_path, rows, [(n, n < 30) for n in range(10, 150)])

    output_dir = str(tmp_path / "out")
    inject_write_failure(monkeypatch, "line_dedup")
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    encoded = to_pandas(corpus_pipeline.run(spark, str(tmp_path), output_dir)).fillna(
        {"doc_id": -1}
    )
    assert len(list((tmp_path / "out" / "toxicity").iterdir())) == 1

    stage_outputs = [
        stored(spark, output_dir, name).fillna({"doc_id": -1})
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    non_toxic, line_deduped, near_deduped, mixed = stage_outputs
    assert all(
        list(docs) == columns
        and set(docs.score) == {1.5}
        and set(docs.n_dropped) == {-1}
        for docs in stage_outputs
    )
    assert (
        sorted(non_toxic.doc_id)
        == sorted(line_deduped.doc_id)
        == sorted([-1, 50, *range(30, len(texts))])
    )
    changed_texts = {
        row.doc_id: row.text
        for row in line_deduped.itertuples()
        if row.text != [*texts, "no id"][int(row.doc_id)]
    }
    assert changed_texts == {200: "", 203: texts[203].split("\n")[0]}
    assert line_deduped.n_chars.equals(line_deduped.text.str.len())
    assert Counter(line_deduped.doc_id) - Counter(near_deduped.doc_id) == {
        50: 1,
        201: 1,
    }

    n_words_before, n_words_after = (
        sum(len(brute_force.words(text)) for text in docs.text)
        for docs in (near_deduped, mixed)
    )
    assert (
        set(mixed.doc_id) <= set(near_deduped.doc_id)
        and max(Counter(mixed.doc_id).values()) == 2
    )
    assert abs(n_words_after - 1.5 * n_words_before) <= 200_000
    assert all(map(brute_force.words, mixed.text))
    text_by_id = dict(zip(mixed.doc_id, mixed.text))
    encoder = brute_force.build_tiktoken_encoder()
    assert sorted(encoded.doc_id) == sorted(mixed.doc_id) and encoded.is_lossless.all()
    for row in encoded.itertuples():
        assert row.token_ids.tolist() == encoder.encode_ordinary(
            text_by_id[row.doc_id] or ""
        )


def test_empty_corpus(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resume_rejects_changed_corpus(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    write_corpus(tmp_path, [(1, "one text", None, None)] * 2, [])
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).count() == 2
    write_corpus(tmp_path, [(1, "one more", None, None)] * 2, [])
    with pytest.raises(ValueError, match="other documents;"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
