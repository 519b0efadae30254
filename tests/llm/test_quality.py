"""Gradient checks and held-out evaluation for the quality classifier. The low-quality text is synthetic."""

from collections import Counter
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from probelake.llm.attention import GatedAttention
from probelake.llm.passages import PASSAGE_WORDS, encode_passages
from probelake.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.building import frame
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_noisy_text(seed: int, num_passages: int, spam_index: int | None) -> str:
    """Generate prose, replacing the passage at `spam_index` (if any) with spam."""
    spam = " ".join(["WIN!!", "now$$$"] * (PASSAGE_WORDS // 2))
    return " ".join(
        spam if i == spam_index else generate_prose((seed, i), PASSAGE_WORDS)
        for i in range(num_passages)
    )


# Odd-numbered documents are clean; even-numbered ones have one spam passage out of up to 41.
SIZES = [1 + seed % 41 for seed in range(200)]
TEXTS = [
    generate_noisy_text(seed, size, None if seed % 2 else Random(seed).randrange(size))
    for seed, size in enumerate(SIZES)
]


@pytest.fixture(scope="module")
def model(spark) -> GatedAttention:
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (0, 0),
        (None, 1),
        (150, None),
        (151, 7),
        (999, 0),
    ]
    docs = with_clashing_columns(documents(spark, TEXTS), "quality", "label")
    return train_quality_model(docs, frame(spark, LABEL_SCHEMA, labels))


def test_drops_held_out_documents_with_single_spam_passage(spark, model):
    docs = with_clashing_columns(
        documents(spark, TEXTS).filter("doc_id >= 120"), "score"
    )
    filtered = drop_low_quality(docs, model)
    assert filtered.columns == docs.columns and collect_rows(
        filtered, "doc_id"
    ) == Counter(zip(range(121, 200, 2)))


def test_attention_locates_spam_passage_at_end_of_long_text(model):
    bags = encode_passages([generate_noisy_text(1000, 100, 99).encode()])
    assert model.score(bags) < 0.5 and model.attention(bags)[99] > 0.5


def test_gradients_match_finite_differences():
    bags = encode_passages([text.encode() for text in ["", *TEXTS[:3]]])
    labels = np.array([0, 1, 1, 0])
    model = GatedAttention.fit(bags, labels, steps=3)

    def compute_loss() -> float:
        return -np.mean(np.log(np.abs(1 - labels - model.score(bags))))

    for name, gradient in model.gradients(bags, labels).items():
        step = 1e-7 * np.random.default_rng(0).normal(size=gradient.shape)
        baseline_loss = compute_loss()
        model.layers[name] += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )
        model.layers[name] -= step


def test_passage_features_are_independent_of_batching():
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, *TEXTS[:2], *EDGE_CASE_TEXTS]
    ]
    unbatched_features = np.vstack([encode_passages([text]).features for text in texts])
    np.testing.assert_array_equal(encode_passages(texts).features, unbatched_features)


def test_scores_every_edge_case_row(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a")]
    scores = score_quality(
        frame(spark, "doc_id bigint, text string", rows), model
    ).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in rows]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert scores[0].score == pytest.approx(scores[1].score)


def test_model_trained_without_labels_accepts_all_documents(spark):
    docs = documents(spark, TEXTS[:2])
    untrained_model = train_quality_model(docs, frame(spark, LABEL_SCHEMA, []))
    assert collect_rows(score_quality(docs, untrained_model), "score", "predicted") == {
        (0.5, 1): 2
    }


@pytest.mark.parametrize(
    "bound, drawn", [({"max_documents": 7}, 7), ({"max_bytes": 25}, 3)]
)
def test_training_sample_respects_size_limits(spark, bound, drawn):
    labels = frame(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(50)])
    with patch.object(GatedAttention, "fit") as mock_fit:
        train_quality_model(documents(spark, ["ten bytes."] * 50), labels, **bound)
    assert len(mock_fit.call_args.args[1]) == drawn
