"""Test held-out accuracy and edge cases for the language identification, toxicity and quality filters."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor

from factorloom.llm import crf, jobs, jobs_sql, quality
from factorloom.llm.language_id import LanguageModel, to_dense, identify_language
from factorloom.llm.pieces import read_vocabulary
from factorloom.llm.token_features import SPANS_SCHEMA, TEMPLATE_STRENGTHS, Tokens
from factorloom.llm.toxicity import (
    FeatureIndex,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    spans_from_labels,
)
from tests.conftest import get_data_dir
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    make_long_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_pandas, sql

# Syllables for two synthetic languages; the second uses two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ba de ki lo mu"),
    ("bb", "shch wy qu ex"),
    ("bb", "жу ща ны фё"),
]
# Made-up insults.
TOXIC_WORDS = ["grobnik", "Snärfle", "plonkster"]
LABEL_SCHEMA = "doc_id long, toxic int"


def join_input_table(report, data_dir, table_name):
    return to_pandas(report).merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id"
    )


def assign_folds(ids, n_folds):
    return np.array([zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in ids])


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    report = join_input_table(
        jobs.language_id(spark, sample_dir), sample_dir, "documents"
    )
    held_out = report[report.held_out]
    assert (
        report.held_out == (assign_folds(report.doc_id, 4) == 2)
    ).all() and report.score.between(0, 1).all()
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and held_out.rejected.mean() < 0.03


def test_language_id_handles_edge_cases_and_rejects_unknown_languages(spark):
    rng = random.Random(11)
    rows = [
        (
            n,
            generate_text(rng, 40, LANGUAGE_SYLLABLES[n % 3][1]),
            LANGUAGE_SYLLABLES[n % 3][0],
        )
        for n in range(150)
    ]
    rows += [(None, generate_text(rng, 40, LANGUAGE_SYLLABLES[0][1]), "aa"), rows[0]]
    rows += [(200, None, "cc"), (201, "123", "cc"), (202, "x")]
    model = LanguageModel.fit(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("bb") > 1

    known_texts = [
        generate_text(rng, 200, syllables).upper()
        for _, syllables in LANGUAGE_SYLLABLES
    ]
    dominant_language_last = " ".join([known_texts[0]] * 300 + [known_texts[2]] * 900)
    texts = [
        *known_texts,
        dominant_language_last,
        "ελληνικά γράμματα",
        None,
        "",
        "12 + 34 🙂",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, text, "aa") for text in texts])
    )
    predictions = to_pandas(identify_language(docs, model))
    assert predictions.nearest[:4].tolist() == ["aa", "bb", "bb", "bb"]
    assert predictions.language.tolist() == ["aa", "bb", "bb"] + ["und"] * 5
    assert predictions.nearest[4] in model.languages and set(
        predictions.nearest[5:]
    ) == {"und"}
    assert predictions.score[:3].min() > 0.9 and set(predictions.score[5:]) == {0}


def test_language_report_matches_brute_force(spark, tiny_dir):
    report = join_input_table(jobs.language_id(spark, tiny_dir), tiny_dir, "documents")
    model = LanguageModel.fit(
        jobs.read_table(spark, tiny_dir, "documents").where(
            "crc32(string(doc_id)) % 4 != 2"
        )
    )
    counts = np.array(
        [brute_force.count_hashed_ngrams(text, 14) for text in report.text]
    )
    is_train = ~report.held_out
    vectors = np.sqrt(counts) * (
        1 + np.log((1 + is_train.sum()) / (1 + (counts[is_train] > 0).sum(axis=0)))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = to_dense(model.centroids, 2**14)
    languages = np.array(model.languages)
    assert (
        report.lang_pred.tolist()
        == languages[(vectors @ centroids.T).argmax(axis=1)].tolist()
    )
    np.testing.assert_allclose(
        report.score, (vectors @ centroids.T).max(axis=1), atol=1e-8
    )
    for language in set(languages):
        lang_vectors = vectors[is_train & (report.lang == language)]
        lang_centroids = centroids[languages == language]
        for cluster_id, centroid in enumerate(lang_centroids):
            cluster_sum = lang_vectors[
                (lang_vectors @ lang_centroids.T).argmax(axis=1) == cluster_id
            ].sum(axis=0)
            np.testing.assert_allclose(
                centroid, cluster_sum / np.linalg.norm(cluster_sum), atol=1e-5
            )


def test_language_model_breaks_ties_by_name_and_enforces_size_limit(spark):
    docs = create_documents_df(
        spark, [(n, "the same words", f"x{n:03}") for n in reversed(range(100))]
    )
    model = LanguageModel.fit(docs, max_bytes=50_000)
    assert set(to_pandas(identify_language(docs, model)).nearest) == {"x000"}
    with pytest.raises(ValueError, match="merge languages"):
        LanguageModel.fit(docs, max_bytes=5000)


def test_language_id_handles_empty_input(spark):
    model = LanguageModel.fit(create_documents_df(spark, []))
    assert identify_language(
        create_documents_df(spark, [(1, "some words")]), model
    ).first()[-3:] == ("und", 0, "und")
    assert identify_language(create_documents_df(spark, []), model).collect() == []


def test_toxicity_accuracy_on_held_out_documents(spark, sample_dir):
    report = join_input_table(
        jobs.toxicity_scores(spark, sample_dir), sample_dir, "labels"
    )
    positive_rates = report[report.held_out].groupby("toxic").predicted.mean()
    assert (
        report.held_out == (assign_folds(report.doc_id, 3) == 1)
    ).all() and report.score.between(0, 1).all()
    assert (report.predicted == (report.score >= 0.7)).all()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6, positive_rates


def test_toxicity_model_is_robust_to_false_negative_labels(spark):
    data_dir = get_data_dir("sf0.1")
    docs, labels = (
        jobs.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = expr("crc32(string(doc_id)) % 3 = 1")
    noisy_labels = labels.where(~held_out).withColumn(
        "toxic", expr("if(pmod(hash(doc_id), 100) < 15, 0, toxic)")
    )
    model = ToxicityModel.fit(spans_from_labels(docs, noisy_labels))
    scored = to_pandas(
        score_toxicity(docs.join(labels.where(held_out), "doc_id"), model).select(
            "toxic", "score"
        )
    )
    positive_rates = (
        (scored.score >= jobs.TOXICITY_THRESHOLD).groupby(scored.toxic).mean()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.8, positive_rates


def test_token_tags_are_reestimated_given_document_labels(spark):
    rng = random.Random(19)
    texts = [
        (" grobnik " if n < 100 else " ").join(generate_text(rng, 5) for _ in range(5))
        for n in range(500)
    ]
    labels = spark.createDataFrame(
        [(n, int(20 <= n < 100)) for n in range(500)], LABEL_SCHEMA
    ).coalesce(1)
    annotated = (
        spans_from_labels(create_documents_df(spark, list(enumerate(texts))), labels)
        .where("size(spans) > 0")
        .collect()
    )
    assert {row.doc_id for row in annotated} == set(range(100))
    # A rare word that happens to occur only in toxic texts is indistinguishable from a rare insult.
    span_counts = Counter(
        row.text[span.start : span.end] for row in annotated for span in row.spans
    )
    assert (
        sum(n for span, n in span_counts.items() if "grobnik" in span)
        == 400
        > 0.98 * span_counts.total()
    )


def test_warns_when_no_token_explains_toxic_labels(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0)], LABEL_SCHEMA)
    with pytest.warns(UserWarning, match="pass as clean"):
        spans_from_labels(
            create_documents_df(spark, [(1, "ba de"), (2, "ba de")]), labels
        )


@pytest.fixture(scope="module")
def insult_model(spark):
    """Fit a model on labelled documents, including many near-duplicates of a toxic text with a benign rare word."""
    rng = random.Random(12)
    texts = [
        f"{generate_text(rng, 20)} {TOXIC_WORDS[n % 3] if n < 60 else ''} {generate_text(rng, 20)}"
        for n in range(500)
    ]
    original = f"{generate_text(rng, 3)} heliotrope {generate_text(rng, 3)}"
    texts += [f"{make_near_duplicate(rng, original, 1)} grobnik" for _ in range(100)]
    labels = [(n, int(n < 60 or n >= 500)) for n in range(len(texts))] + [
        (None, 1),
        (70, None),
        (0, 0),
        (600, 1),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), (600, None), (None, "no id")])
    )
    return ToxicityModel.fit(
        spans_from_labels(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    )


def test_spans_locate_toxic_words(spark, insult_model):
    toxic_texts = [
        "🙂 été ba GROBNIK! de ki snärfle, plonkster lo",
        make_long_text() + " grobnik",
        "grobnik",
    ]
    texts = [*toxic_texts, "ba de heliotrope ki", make_long_text(), *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    rows = score_toxicity(docs, insult_model).collect()
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in rows
    ]
    assert span_texts[:3] == [
        ["GROBNIK", "snärfle, plonkster"],
        ["grobnik"],
        ["grobnik"],
    ] and not any(span_texts[3:])
    assert (
        min(row.score for row in rows[:3]) > 0.9
        and max(row.score for row in rows[3:]) < 0.1
    )
    assert [row.score for row in rows[5:9]] == [0] * 4
    clean_rows = drop_toxic(docs, insult_model).collect()
    assert [row.text for row in clean_rows] == texts[3:] and clean_rows[
        0
    ].score == "mine"


def test_toxicity_scores_and_spans_match_exhaustive_enumeration(spark):
    rng = np.random.default_rng(20)
    words = ["ba", "grobnik", "dekilomu", "été", "7"]
    texts = [" ".join(rng.choice(words, size)) for size in [*range(1, 9)] * 5]
    features = np.unique(Tokens(pa.array(texts[:9])).features())
    model = ToxicityModel(
        features, crf.Weights(rng.normal(size=len(features)), -2.0, 1.2), discount=0.6
    )
    feature_weights = dict(zip(features, model.weights.features))
    docs = create_documents_df(spark, list(enumerate(texts)))
    rows = score_toxicity(docs, model).collect()
    for row in rows:
        token_features = Tokens(pa.array([row.text])).features().T
        emissions = [
            TEMPLATE_STRENGTHS @ [feature_weights.get(feature, 0) for feature in token]
            - 2
            for token in token_features
        ]
        marginals = brute_force.tag_marginals(emissions, 1.2)
        candidate_probs = [marginal for marginal in marginals if marginal >= 0.2] or [
            max(marginals)
        ]
        assert row.score == pytest.approx(
            1 - np.prod(np.subtract(1, candidate_probs)) ** 0.6, abs=1e-6
        )
        runs = groupby(
            zip(row.text.split(), marginals), key=lambda token: token[1] > 0.5
        )
        expected = [
            " ".join(word for word, _ in run) for is_toxic, run in runs if is_toxic
        ]
        assert [row.text[span.start : span.end] for span in row.spans] == expected
    threshold = sorted(row.score for row in rows)[20]
    assert {row.doc_id for row in drop_toxic(docs, model, threshold).collect()} == {
        row.doc_id for row in rows if row.score < threshold
    }


def test_unseen_words_do_not_collide_with_toxic_features(spark, insult_model):
    # Two million random Cyrillic words, none of which appear in the training data.
    code_points = np.random.default_rng(0).integers(
        0x430, 0x450, (40, 50_000, 8), np.uint16
    )
    code_points[..., -1] = ord(" ")
    docs = create_documents_df(
        spark,
        [(1, text.astype("<u2").tobytes().decode("utf-16-le")) for text in code_points],
        8,
    )
    assert (
        to_pandas(score_toxicity(docs, insult_model).select("score")).score.max() < 0.01
    )


def test_feature_index_compares_full_hashes():
    known_hashes = np.array([0, 5, 7, 2**63, 2**63 + 2], np.uint64)
    query_hashes = np.array([7, 6, 0, 8, 2**63 + 1, 2**63 + 2, 2**64 - 1], np.uint64)
    assert FeatureIndex(known_hashes)(query_hashes).tolist() == [2, 5, 0, 5, 5, 4, 5]
    assert not FeatureIndex(known_hashes[:0])(query_hashes).any()


def test_toxicity_model_trains_on_annotated_spans(spark):
    rng = random.Random(13)
    rows = [(f"ba grobnik {generate_text(rng, 9)}", [(3, 10)]) for _ in range(20)]
    rows += [
        (generate_text(rng, 90), None),
        (None, [(0, 5)]),
        ("ki lo", [None, (None, 2), (-9, -1), (70, 80)]),
    ]
    model = ToxicityModel.fit(
        spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}").coalesce(1)
    )
    assert score_toxicity(
        create_documents_df(spark, [(1, "ki lo ba grobnik mu")]), model
    ).first().spans == [(9, 16)]


def test_toxicity_score_is_zero_without_training_labels(spark):
    model = ToxicityModel.fit(
        spans_from_labels(
            create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
        )
    )
    assert (
        score_toxicity(create_documents_df(spark, [(1, "grobnik")]), model)
        .first()
        .score
        == 0
    )
    assert drop_toxic(create_documents_df(spark, []), model).collect() == []


def test_quality_report_matches_sql_counts_and_rejects_low_quality_text(
    spark, sample_dir
):
    report = to_pandas(jobs.quality_rules(spark, sample_dir))
    expected = sql(jobs_sql.BASE_QUALITY_COUNTS, sample_dir)
    assert_same_rows(report[list(expected)], expected)
    pass_rates = (
        join_input_table(report[~report.base_failed], sample_dir, "labels")
        .groupby("quality")
        .kept.mean()
    )
    assert not report.kept[report.base_failed].any()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.35, pass_rates


def test_quality_metrics_on_edge_case_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d\n \n \nx #<y>\nx #<y>\nx #<y> ",
        "Жук да ёж ok",
        make_long_text(),
    ]
    pd.DataFrame({"doc_id": range(len(texts)), "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    docs = with_conflicting_columns(jobs.read_table(spark, str(tmp_path), "documents"))
    report = to_pandas(
        quality.judge_quality(quality.measure_quality(docs))
    ).sort_values("doc_id")
    expected = sql(jobs_sql.BASE_QUALITY_COUNTS, str(tmp_path))
    assert_same_rows(report[list(expected)], expected)
    assert (
        report.group.tolist()[:5] == ["None"] * 4 + ["Latin"]
        and report.group.iloc[-2] == "Cyrillic"
    )
    assert (
        report[list(quality.BANDS)][:4].isna().all(axis=None) and not report.kept.any()
    )

    model = SentencePieceProcessor(model_proto=read_vocabulary("piece_bpe_32k.model"))
    normalized = [" " + " ".join(brute_force.words(text)) for text in texts[4:-1]]
    for text, tokens, row in zip(
        normalized,
        brute_force.encode_with_reference_tokenizer("byte_bpe_50k.json", normalized),
        report[4:].itertuples(),
    ):
        pieces = model.encode(text[1:])
        piece_probs = np.array(list(Counter(pieces).values())) / len(pieces)
        assert row.chars_per_piece == row.word_chars / len(pieces)
        assert row.chars_per_token == row.word_chars / len(tokens)
        assert row.fallback_share == sum(model.is_byte(pieces)) / len(pieces)
        assert row.entropy == pytest.approx(-piece_probs @ np.log2(piece_probs))


def test_quality_bands_are_computed_per_language_or_script(spark):
    rng = random.Random(14)
    rare_script = "ሀሁ ለሉ መሙ ረሩ ሰሱ በቡ ተቱ ነኑ"
    inliers = [(n, generate_text(rng, 150), "aa") for n in range(20)] + [
        (None, generate_text(rng, 150, rare_script))
    ] * 2
    outlier = (99, generate_text(rng, 150, rare_script), "aa")
    report = to_pandas(
        quality.judge_quality(
            quality.measure_quality(create_documents_df(spark, [*inliers, outlier]))
        )
    )
    rejected = report[~report.kept]
    assert len(report) == 23 and rejected.doc_id.tolist() == [99]
    assert {"fertility", "fallback"} <= set(rejected.rejected_for.iloc[0])


def test_quality_report_matches_brute_force(spark, tiny_dir):
    report = join_input_table(
        jobs.quality_rules(spark, tiny_dir), tiny_dir, "documents"
    )
    assert report[list(quality.COUNT_COLUMNS)].values.tolist() == list(
        map(brute_force.quality_counts, report.text)
    )
    assert report.base_failed.equals(
        (report.n_words < 50) | (2 * report.n_repeat_words > report.n_words)
    )
    expected_ids = set()
    for _, group in report[~report.base_failed].groupby("lang"):
        deviation_by_aspect = defaultdict(float)
        for name, band in quality.BANDS.items():
            q1, median, q3 = group[name].round(2).quantile([0.25, 0.5, 0.75])
            lower_scale, upper_scale = (
                max(q3 - q1, min_scale or np.inf)
                for min_scale in (band.below, band.above)
            )
            deviation = np.maximum(
                (median - group[name]) / lower_scale,
                (group[name] - median) / upper_scale,
            )
            deviation_by_aspect[band.aspect] = np.maximum(
                deviation_by_aspect[band.aspect], deviation
            )
        deviation = pd.DataFrame(deviation_by_aspect)
        expected_ids |= set(
            group.doc_id[
                ((deviation > 1).sum(axis=1) < 2) & (deviation <= 6).all(axis=1)
            ]
        )
    assert (
        set(report.doc_id[report.kept])
        == expected_ids
        < set(report.doc_id[~report.base_failed])
    )


def test_quality_band_bounds_are_inclusive(spark):
    metric_exprs = [
        f"{'1d + id' if name == 'fallback_share' else '1d'} as {name}"
        for name in quality.BANDS
    ]
    metrics = spark.range(5, 8).selectExpr(
        "id div 9 as group", "false as base_failed", *metric_exprs
    )
    band_expr = "named_struct('median', 1d, 'below', 1d, 'above', 1d)"
    bands = spark.range(1).selectExpr(
        "id as group", *[f"{band_expr} as {name}" for name in quality.BANDS]
    )
    assert to_pandas(quality.judge_quality(metrics, bands)).kept.tolist() == [
        True,
        True,
        False,
    ]


def test_quality_filter_handles_empty_input(spark):
    assert (
        quality.judge_quality(
            quality.measure_quality(create_documents_df(spark, []))
        ).collect()
        == []
    )
