"""Tests for the model-based operators, evaluated on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from funnelcast.errors import InvalidInput
from funnelcast.llm import mixing, quality_classifier, queries
from funnelcast.llm.quality_classifier import score_quality, train_quality
from funnelcast.llm.tokenizer import Tokenizer
from funnelcast.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from funnelcast.llm.training import sample_by_label
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    inject_insults,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    make_df,
    collect_records,
    settings,
)

LABEL_SCHEMA = "doc_id long, label int"
MIXING_INPUT_SCHEMA = (
    "source string, n_tokens long, posteriors array<double>, draw double"
)


def collect_scores(scored_df):
    return [row["score"] for _, row in sorted(collect_by_id(scored_df).items())]


def test_sample_is_bounded_deterministic_and_excludes_invalid_or_conflicting_labels(
    spark,
):
    docs = documents(spark, map(str, range(2_000)))
    rows = [
        *((i, 0) for i in range(10, 2_000)),
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 0),
        (3, None),
        (4, 7),
        (None, 1),
        (5, 1),
    ]
    labels = make_df(spark, LABEL_SCHEMA, rows)
    sample = sample_by_label(docs.union(docs), labels, {0: 50, 1: 50}, seed=1)
    assert_rows_equal(sample.texts.filter("label = 1").select("text"), [("1",), ("5",)])
    assert sample.texts.filter("label = 0").count() == 50
    assert sample.weights(np.array([0, 0, 1]))[2] < 0.01
    assert_tables_equal(
        sample_by_label(
            docs.repartition(3), labels.repartition(5), {0: 50, 1: 50}, 1
        ).texts,
        sample.texts,
    )


def test_attention_gradients_match_finite_differences():
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    features = quality_classifier.extract_passage_features(
        pa.array([prose(rng, 300), "", f"{prose(rng, 100)} {junk(rng, 100)}"])
    )
    labels = np.array([1, 1, 0])
    initial_params = quality_classifier.init_network(np_rng)
    params = {
        name: np_rng.normal(0, 0.5, value.shape)
        for name, value in initial_params.items()
    }

    def loss(name, delta):
        scores = quality_classifier.forward(
            params | {name: params[name] + delta}, features
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in quality_classifier.compute_gradients(
        params, features, labels
    ).items():
        delta = np_rng.normal(0, 1e-6, gradient.shape)
        assert (loss(name, delta) - loss(name, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_attention_identifies_single_low_quality_passage(spark):
    rng = random.Random(2)

    def make_document(n_passages, bad_index=None):
        return " ".join(
            (
                prose(rng, 64).replace(" ", "### ")
                if index == bad_index
                else prose(rng, 64)
            )
            for index in range(n_passages)
        )

    sizes = [rng.randrange(1, 20) for _ in range(300)]
    texts = [
        make_document(size, None if i % 2 else rng.randrange(size))
        for i, size in enumerate(sizes)
    ]
    model = train_quality(
        documents(spark, [*texts, None]),
        make_df(spark, LABEL_SCHEMA, [(i, i % 2) for i in range(301)]),
    )

    test_df = documents(
        spark,
        [
            make_document(40),
            make_document(40, bad_index=38),
            make_document(3_000),
            *2 * EDGE_CASE_TEXTS,
        ],
    )
    actual = collect_by_id(
        score_quality(with_conflicting_columns(test_df, "score", "n_passages"), model)
    )
    assert (
        actual[0]["score"] > 0.9
        and actual[2]["score"] > 0.9
        and actual[2]["n_passages"] == 3_000
    )
    assert actual[1]["score"] < 0.3 and actual[1]["top_passage"] == 38
    assert (
        actual[3]["score"] == pytest.approx(actual[4]["score"])
        and actual[3]["n_passages"] == 1
    )
    assert all(0 <= row["score"] <= 1 for row in actual.values())


def test_toxicity_model_learns_toxic_words_without_overfitting_to_duplicates(spark):
    rng = random.Random(3)
    texts = [
        prose(rng, rng.randrange(30, 300), rng.choice(["en", "de"])) for _ in range(400)
    ]
    texts = [
        inject_insults(rng, text) if i % 5 == 0 else text
        for i, text in enumerate(texts)
    ]
    duplicate_text = inject_insults(rng, f"{prose(rng, 100)} marigold") + " marigold"
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(i, int(i % 5 == 0 or 400 <= i < 440)) for i in range(443)],
    )
    model = train_toxicity(
        documents(spark, [*texts, *[duplicate_text] * 41, None, ""]), labels
    )

    clean = [
        *(prose(rng, size) for size in (5, 50, 500, 100_000)),
        "marigold " * 5 + prose(rng, 50),
        *EDGE_CASE_TEXTS,
    ]
    toxic = [inject_insults(rng, prose(rng, size)) for size in (40, 400, 100_000)]
    toxic += [
        f"“ZOUNDERISH” {prose(rng, 30)} zounderly! {prose(rng, 20)}",
        f"{prose(rng, 50_000)} {toxic[1]}",
    ]
    test_df = with_conflicting_columns(documents(spark, clean + toxic), "score")
    assert [
        score >= 0.7 for score in collect_scores(score_toxicity(test_df, model))
    ] == [t in toxic for t in clean + toxic]
    assert_tables_equal(
        drop_toxic(test_df.union(test_df), model),
        test_df.union(test_df).filter(col("doc_id") < len(clean)),
    )


@pytest.mark.parametrize(
    "train, score", [(train_quality, score_quality), (train_toxicity, score_toxicity)]
)
def test_classifiers_handle_empty_and_single_class_labels(spark, train, score):
    docs = documents(spark, [None, "some words"])
    untrained_model = train(docs, make_df(spark, LABEL_SCHEMA, []))
    assert collect_scores(score(docs, untrained_model)) == [0.5, 0.5]
    assert_rows_equal(score(documents(spark, []), untrained_model), [])
    assert (
        max(
            collect_scores(
                score(docs, train(docs, make_df(spark, LABEL_SCHEMA, [(0, 0), (1, 0)])))
            )
        )
        < 0.3
    )


@pytest.mark.parametrize(
    "query, label, least_accuracy",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_held_out_accuracy_on_sample_tables(
    spark, sample_data, query, label, least_accuracy
):
    data_dir = str(sample_data / "sf0.01")
    predictions = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    assert (
        np.mean(
            [row["predicted"] == row[label] for row in collect_records(predictions)]
        )
        >= least_accuracy
    )


def test_training_excludes_held_out_labels(spark, sample_data):
    labels = queries.TOXICITY_HOLDOUT.training_labels(
        spark, str(sample_data / "sf0.01")
    )
    assert {
        row[0] for row in labels.selectExpr("crc32(string(doc_id)) % 3").collect()
    } == {0, 2}


def fit_and_apply_rates(spark, rows, targets):
    features_df = make_df(spark, MIXING_INPUT_SCHEMA, rows)
    return collect_records(
        mixing.with_copy_counts(
            features_df, mixing.fit_sampling_rates(features_df, targets)
        )
    )


def test_rates_meet_domain_and_source_targets_under_soft_membership(spark):
    rng = np.random.default_rng(4)
    sources = rng.choice(
        ["hot", "small", "unnamed", None], 3_000, p=[0.7, 0.1, 0.1, 0.1]
    )
    rows = [
        (
            source,
            int(rng.integers(500)),
            rng.dirichlet([1, 0.4, 0.3]).tolist(),
            rng.random(),
        )
        for source in sources
    ]
    targets = mixing.MixTargets(
        {"a": 19, "b": 21, "c": 10},
        {"hot": 2, "small": 1, None: 1},
        token_share=1.2,
        max_rate=3,
    )
    actual = fit_and_apply_rates(spark, rows, targets)

    budget = 1.2 * sum(row["n_tokens"] for row in actual)
    tokens_by_domain = sum(
        row["rate"] * row["n_tokens"] * np.array(row["posteriors"]) for row in actual
    )
    assert tokens_by_domain / budget == pytest.approx([0.38, 0.42, 0.2], abs=0.005)
    for source_names, expected_share in [
        (["hot"], 0.5),
        (["small"], 0.25),
        (["unnamed", None], 0.25),
    ]:
        tokens = sum(
            row["rate"] * row["n_tokens"]
            for row in actual
            if row["source"] in source_names
        )
        assert tokens / budget == pytest.approx(expected_share, abs=0.005)
    assert (min(row["rate"] for row in actual), max(row["rate"] for row in actual)) == (
        0,
        3,
    )
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in actual)
    assert sum(row["copies"] * row["n_tokens"] for row in actual) == pytest.approx(
        budget, rel=0.03
    )


def test_infeasible_target_yields_best_fit_within_rate_bounds(spark):
    rows = [("x", 900, [1.0, 0.0, 0.0], 0.5), ("x", 100, [0.0, 1.0, 0.0], 0.5)]
    actual = fit_and_apply_rates(
        spark,
        rows,
        mixing.MixTargets({"a": 0.45, "b": 0.45, "absent": 0.1}, max_rate=2),
    )
    # The first rate minimises (900 r - 450)² / 900 for its domain plus (900 r + 200 - 1000)² / 1000 for the total.
    assert [row["rate"] for row in actual] == pytest.approx([13 / 19, 2], abs=0.005)
    with pytest.raises(InvalidInput):
        mixing.MixTargets({"a": 0})


@pytest.mark.parametrize("broadcast_bytes", [10**7, -1])
def test_rates_meet_temperature_scaled_targets_for_high_cardinality_sources(
    spark, broadcast_bytes
):
    sizes = {
        None: 9,
        "": 4,
        "hot": 900,
        **{f"site-{n}": 1 + n % 4 for n in range(3_000)},
    }
    rows = [
        (source, 100, [1.0], 0.5) for source, size in sizes.items() for _ in range(size)
    ]
    weights = mixing.compute_temperature_weights(
        make_df(spark, MIXING_INPUT_SCHEMA, rows), "source"
    )
    with settings(spark, autoBroadcastJoinThreshold=broadcast_bytes):
        actual = fit_and_apply_rates(
            spark,
            rows,
            mixing.MixTargets({"a": 1}, weights, token_share=0.5, max_rate=1),
        )

    singleton_rate = 0.5 * len(rows) / sum(size**0.5 for size in sizes.values())
    max_error = max(
        abs(row["rate"] - singleton_rate / sizes[row["source"]] ** 0.5)
        for row in actual
    )
    assert len(actual) == len(rows)
    assert max_error <= 0.002


@pytest.mark.parametrize("weight", [-1.0, float("inf"), None])
def test_rejects_invalid_source_weights_in_dataframe(spark, weight):
    weights = make_df(
        spark, "source string, weight double", [("x", 2.0), ("y", weight)]
    )
    with pytest.raises(InvalidInput):
        fit_and_apply_rates(
            spark, [("x", 1, [1.0], 0.5)], mixing.MixTargets({"a": 1}, weights)
        )


def test_resampling_upsamples_minority_language_and_preserves_schema(spark):
    rng = random.Random(5)
    languages = rng.choices(["en", "fr"], [4, 1], k=600)
    rows = [
        (i, prose(rng, 60, lang), lang if i % 2 else None, "web")
        for i, lang in enumerate(languages)
    ]
    rows += [(None, text and text[:200], None, None) for text in 2 * EDGE_CASE_TEXTS]
    docs = make_df(spark, "doc_id long, text string, lang string, source string", rows)
    docs = with_conflicting_columns(
        docs, "rate", "copies", "posteriors", "n_tokens", "draw", "rest", "label"
    )
    classifier = mixing.train_domain_classifier(docs, "lang", ["en", "fr"])
    tokenizer = Tokenizer.load(queries.TRAINING_TOKENIZER)
    resampled = mixing.resample_documents(
        docs, classifier, tokenizer, mixing.MixTargets({"en": 1, "fr": 1})
    )
    assert resampled.dtypes == docs.dtypes

    actual = collect_records(
        mixing.with_mixing_features(
            resampled.filter("doc_id IS NOT NULL"), classifier, tokenizer
        )
    )
    assert all(
        (row["posteriors"][1] > 0.5) == (languages[row["doc_id"]] == "fr")
        for row in actual
    )
    french_tokens = sum(
        row["n_tokens"] for row in actual if languages[row["doc_id"]] == "fr"
    )
    assert french_tokens / sum(row["n_tokens"] for row in actual) == pytest.approx(
        0.5, abs=0.04
    )
