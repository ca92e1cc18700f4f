"""Test language identification: gradients, held-out accuracy and edge cases."""

import numpy as np
import pytest

from tallyhouse.llm import gru
from tallyhouse.llm.jobs import document_languages
from tallyhouse.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

FAST_TRAINING = TrainingConfig(steps=25, windows_per_step=16)


def greek(seed: int, words: int) -> str:
    """Generate synthetic text using Greek letters."""
    return prose(seed, words).translate(
        str.maketrans("aeioubdgklmnprst", "αειουβδγκλμνπρστ")
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 60), label)
        for seed in range(20)
        for generate_text, label in ((prose, "la"), (greek, "el"))
    ]
    return spark.createDataFrame(
        [*rows, (None, "xx"), ("123", "xx"), ("text", None)], "text string, lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_TRAINING)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.init_network(3, 4, rng))
    )
    windows, labels = gru.split_into_windows([b"abcabcabcab", b"", b"cb"], 6)

    def compute_loss(weights: gru.Network) -> float:
        true_class_probs = gru.predict_positions(weights, windows)[
            :, labels, np.arange(len(labels))
        ]
        return -np.log(true_class_probs[windows != gru.PAD]).mean()

    for name, gradient in (
        gru.compute_gradients(network, windows, labels)._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, sample_dir)
        .join(ground_truth_df, "doc_id")
        .filter("held_out")
    )
    metrics_df = held_out_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))", "min(score)", "max(score)"
    )
    row_count, accuracy, min_score, max_score = metrics_df.first()
    assert row_count > 250 and accuracy >= 0.97 and 0.25 <= min_score <= max_score <= 1


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, model):
    latin_text = prose(1, 3000)
    texts = [latin_text, None, f"{latin_text} {greek(2, 300_000)}"]
    latin_row, _, mixed_row = (
        identify_languages(documents(spark, texts), model, with_spans=True)
        .orderBy("doc_id")
        .collect()
    )
    assert (latin_row.lang_pred, mixed_row.lang_pred) == ("la", "el")
    assert [span.start for span in mixed_row.lang_spans] == [
        0,
        *(span.end for span in mixed_row.lang_spans[:-1]),
    ]
    assert mixed_row.lang_spans[-1].end == len(texts[2].encode())
    latin_byte_count = sum(
        span.end - span.start for span in mixed_row.lang_spans if span.lang == "la"
    )
    assert latin_byte_count == pytest.approx(len(latin_text), abs=64)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        add_conflicting_columns(documents(spark, [None, "", " \n", "12 + 3 🙂"])), model
    )
    assert model.languages == ("el", "la")
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)] * 4
    )
    assert_conflicting_columns_preserved(predictions_df)


def test_training_ignores_row_order_and_duplicates(labelled, model):
    retrained_model = fit_language_model(
        labelled.union(labelled).repartition(5), FAST_TRAINING
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_model_trained_without_labels_predicts_undetermined(labelled):
    model = fit_language_model(labelled.filter("lang IS NULL"), FAST_TRAINING)
    assert set(
        collect_sorted_rows(identify_languages(labelled, model), "lang_pred", "score")
    ) == {("und", 0.0)}
