import numpy as np
import pyarrow as pa
import pytest

from lakestar.llm.additive_model import fit_additive_model
from lakestar.llm.quality import (
    FEATURES,
    PRIOR_QUALITY,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_as_dict

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["go go go\nGO! 12 long.\n\ngo go go"]))[0],
            strict=True,
        )
    )
    assert features == pytest.approx(
        {
            "words": 9,
            "bytes_per_word": 22 / 9,
            "words_per_line": 3,
            "capital_letters": 2 / 22,
            "digits": 2 / 22,
            "sentence_marks": 1 / 22,
            "symbols": 1 / 22,
            "short_words": 8 / 9,
            "shouted_words": 1 / 9,
            "words_without_letters": 1 / 9,
            "stuttered_words": 4 / 9,
            "different_words": 4 / 9,
            "commonest_word": 6 / 9,
            "repeated_triples": 1 / 7,
            "repeated_line_bytes": 8 / 28,
        }
    )


def test_features_are_independent_of_other_rows_in_batch():
    texts = pa.array([text for _, text in make_edge_case_rows()])
    per_row_features = np.concatenate(
        [extract_text_features(texts[n : n + 1]) for n in range(len(texts))]
    )
    assert (
        np.array_equal(extract_text_features(texts), per_row_features)
        and np.isfinite(per_row_features).all()
    )


def test_learning_xor_requires_pairwise_interaction_term():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)
    additive_model, interaction_model = (
        fit_additive_model(features[:4000], labels[:4000], pairs=num_pairs)
        for num_pairs in (0, 1)
    )

    def held_out_accuracy(model):
        return np.mean((model.probability(features[4000:]) > 0.5) == labels[4000:])

    assert interaction_model.terms[-1].features == (1, 3)
    assert (
        held_out_accuracy(additive_model) < 0.6
        and held_out_accuracy(interaction_model) > 0.95
    )


def test_detects_trailing_spam_in_unseen_documents(spark):
    def make_text(n):
        return generate_text(n, 150 + n % 50) + " buy$$$" * (60 if n % 4 == 0 else 0)

    docs_df = create_documents_df(
        spark, [*((n, make_text(n)) for n in range(100, 500)), *make_edge_case_rows()]
    )
    label_rows = [
        *((n, int(n % 4 > 0)) for n in range(100, 400)),
        (None, 0),
        (2, None),
        (3, 7),
        (1, 1),
        (1, 1),
        (-1, 0),
    ]
    model = fit_quality_model(
        docs_df, create_df(spark, label_rows, LABEL_SCHEMA), max_training_rows=200
    )
    scored_df = score_quality(
        with_conflicting_columns(docs_df, "score", "features"), model
    )

    held_out_scores = collect_as_dict(
        scored_df.filter("doc_id BETWEEN 400 AND 499"), "doc_id", "score"
    )
    assert all((score >= 0.7) == (n % 4 > 0) for n, score in held_out_scores.items())
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    assert_conflicting_columns_preserved(scored_df, "features")


def test_scores_default_to_prior_without_labels(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    scores = (
        score_quality(
            docs_df, fit_quality_model(docs_df, create_df(spark, [], LABEL_SCHEMA))
        )
        .select("score")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        [PRIOR_QUALITY] * len(make_edge_case_rows())
    )
