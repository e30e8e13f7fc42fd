import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_labels_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tripmart.llm.corpus import sample_labelled_docs
from tripmart.llm.quality_model import (
    FactorizationMachine,
    extract_features,
    fit_quality_model,
    score_quality,
)


@pytest.fixture
def small_model():
    features = [
        extract_features(text, [3.0], 8) for text in (b"One two, two!\n3", b"", b"x")
    ]
    num_numeric_features = len(features[0].numbers)
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.2, (4, 8 + num_numeric_features + 1))
    model = FactorizationMachine(
        8,
        ("size",),
        np.zeros(num_numeric_features),
        np.ones(num_numeric_features),
        parameters[0],
        parameters[1:],
    )
    return model, model.encode(features), parameters


def test_linear_time_logits_match_explicit_pairwise_sum(small_model):
    model, encoded, _ = small_model
    ends = np.cumsum(encoded.sizes)
    for logit, start, end in zip(model.logits(encoded), ends - encoded.sizes, ends):
        row = list(zip(encoded.features[start:end], encoded.values[start:end]))
        linear = sum(model.weights[i] * x for i, x in row)
        interaction_weights = model.factors.T @ model.factors
        pairwise = sum(
            interaction_weights[i, j] * x * y for (i, x), (j, y) in combinations(row, 2)
        )
        assert logit == pytest.approx(linear + pairwise)


def test_gradient_matches_log_loss_finite_difference(small_model):
    model, encoded, parameters = small_model
    labels = np.array([1, 0, 1])

    def compute_loss():
        return np.logaddexp(0, (1 - 2 * labels) * model.logits(encoded)).mean()

    step = np.random.default_rng(1).normal(0, 1e-7, parameters.shape)
    initial_loss = compute_loss()
    expected_delta = (model.gradient(encoded, labels) * step).sum()
    parameters += step
    assert compute_loss() - initial_loss == pytest.approx(expected_delta, rel=1e-3)


def held_out_accuracy(spark, texts, labels):
    docs = create_documents_df(spark, texts)
    train_size = len(texts) // 2
    model = fit_quality_model(
        docs, create_labels_df(spark, enumerate(labels[:train_size])), ["n_chars"]
    )
    scored = score_quality(docs.filter(f"doc_id >= {train_size}"), model).collect()
    return np.mean([(row.score >= 0.5) == labels[row.doc_id] for row in scored])


def test_detects_low_quality_text_on_held_out_rows(spark):
    # Deliberately corrupt every other text to create negative examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: f"{text[:40]} " * 9,
    ]
    texts = [generate_text(n, 30 + n % 50) for n in range(200)]
    texts = [
        text if n % 2 else corruptions[n % 3](text) for n, text in enumerate(texts)
    ]
    assert held_out_accuracy(spark, texts, [n % 2 for n in range(200)]) >= 0.98


def test_learns_xor_feature_interaction(spark):
    rng = random.Random(0)
    bit_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(200)]
    texts = [f"{['red', 'tan'][a]} {['cat', 'dog'][b]}" for a, b in bit_pairs]
    assert held_out_accuracy(spark, texts, [a ^ b for a, b in bit_pairs]) == 1


def test_scores_all_edge_case_rows(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)).replace(
        0, None, "n_chars"
    )
    labels = create_labels_df(
        spark, [(1001, 0), (1002, None), (None, 1), (1004, 1), (1004, 0), (-1006, 1)]
    )
    scored = score_quality(docs, fit_quality_model(docs, labels, ["n_chars"])).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in scored)


def test_sample_size_is_bounded_with_duplicate_rows(spark):
    docs = create_documents_df(spark, [(n % 20, "text") for n in range(200)])
    assert (
        sample_labelled_docs(
            docs, create_labels_df(spark, [(n, 1) for n in range(20)]), 5
        ).count()
        == 5
    )


def test_model_fit_without_labels_returns_neutral_score(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert rows(score_quality(create_documents_df(spark, ["some text"]), model)) == {
        (0, 0.5): 1
    }
    assert score_quality(create_documents_df(spark, []), model).collect() == []
