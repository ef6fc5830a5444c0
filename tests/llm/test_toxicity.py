"""Test the toxicity classifier's gradients, held-out accuracy and full-text coverage. The insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from starwake.llm import queries, recipe
from starwake.llm.toxicity import network
from starwake.llm.toxicity.classifier import train_toxicity
from starwake.llm.toxicity.inputs import PADDING, Lexicon, WindowedTexts, Words
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.rows import frame, collect_dicts, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 20)} blorgwit, {generate_text(-seed, 50)} Zunkface! {generate_text(seed + 999, 9)}"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels. Clean texts include "it" so that this insult suffix is not learned as toxic."""
    rows = [
        (
            doc_id,
            (
                f"it {generate_text(doc_id, 80)}"
                if doc_id % 5
                else generate_toxic_text(doc_id)
            ),
        )
        for doc_id in range(100, 400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (3, 1),
        (4, 0),
        (6, None),
        (None, 1),
        (100, 0),
    ]
    return with_conflicting_columns(
        documents(spark, rows + make_edge_case_documents())
    ), frame(spark, LABEL_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(labelled):
    return recipe.fit_toxicity_model(*labelled)


def build_lexicon(texts: pa.Array) -> Lexicon:
    words = Words.of(texts)
    ngrams = np.unique(np.concatenate([batch for _, batch in words.grams()]))
    feature_tables = [pa.table({"word": words.distinct}), pa.table({"gram": ngrams})]
    features = pa.concat_tables(feature_tables, promote_options="default")
    return Lexicon(features.append_column("log_odds", [np.ones(len(features))]))


def test_gradients_match_finite_differences():
    texts = pa.array(["one two three one five", "six", "two seven nine"])
    rng = np.random.default_rng(0)
    lexicon = build_lexicon(texts[:2])
    windowed_texts = WindowedTexts(texts, lexicon, size=4, stride=2)
    initial_weights = network.initialize_weights(lexicon, 3, 4, rng)
    weights = {
        name: rng.normal(0, 0.6, values.shape)
        for name, values in initial_weights.items()
    }
    loss_args = (
        windowed_texts,
        windowed_texts.windows(slice(None)),
        np.array([1.0, 0.0, 1.0, 0.0]),
    )
    for name, gradient in network.loss_and_gradients(weights, *loss_args)[1].items():
        step = 1e-6 * rng.standard_normal(gradient.shape)
        perturbed_weights = (
            weights | {name: weights[name] + delta} for delta in (step, -step)
        )
        loss_plus, loss_minus = (
            network.loss_and_gradients(params, *loss_args)[0]
            for params in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_windows_overlap_and_cover_every_word():
    texts = pa.array(["“A”—b, c😀d É f g h", None, "...", "a é"])
    windowed_texts = WindowedTexts(texts, build_lexicon(texts), size=4, stride=3)
    assert windowed_texts.texts.tolist() == [0, 0, 0, 3]
    windows = windowed_texts.windows(slice(None)).T.tolist()
    assert windows == [
        [0, 1, 2, 3],
        [3, 4, 5, 6],
        [4, 5, 6, 7],
        [0, 4, PADDING, PADDING],
    ]


def test_precision_and_recall_on_held_out_sample_data(spark, folders):
    labels = dict(sample_rows(folders["large"], "labels", "doc_id", "toxic"))
    rows = collect_dicts(queries.toxicity_scores(spark, folders["large"]))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    outcomes = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    # Label noise limits any classifier's performance: 5% of the sample's toxic labels are on texts with no insult.
    tp = outcomes.count((1, 1))
    fn = outcomes.count((1, 0))
    fp = outcomes.count((0, 1))
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.9


def test_detects_insults_in_long_texts_and_unseen_spellings(model):
    long_text = generate_text(7, 400_000)
    scores = model.scores(
        pa.array(
            [
                long_text,
                f"{long_text} zunkface",
                f"{long_text[:999]} BLORGWITS {long_text[:999]}",
            ]
        )
    )
    assert (scores >= recipe.TOXICITY_THRESHOLD).tolist() == [False, True, True]


def test_edge_case_scores_depend_only_on_text(spark, model):
    input_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    for text, score in collect_sorted_tuples(
        input_df.select("text", model.score(spark))
    ):
        assert score == pytest.approx(
            model.scores(pa.array([text], pa.string()))[0], abs=1e-5
        )
        assert (
            0 < score < recipe.TOXICITY_THRESHOLD
            if (text or "").strip()
            else score == 0
        ), (text or "")[:30]


def test_held_out_labels_and_partitioning_do_not_change_the_model(labelled, model):
    documents_df, labels_df = labelled
    flipped_df = labels_df.withColumn(
        "toxic", labels_df["toxic"].bitwiseXOR(recipe.is_held_out().cast("int"))
    )
    retrained_model = recipe.fit_toxicity_model(documents_df.repartition(7), flipped_df)
    assert all(
        np.array_equal(retrained_model.weights[name], values)
        for name, values in model.weights.items()
    )


@pytest.mark.parametrize(("rows", "score"), [([], 0), ([(1, "zunkface")], 1)])
def test_training_without_both_classes(spark, rows, score):
    trained_model = train_toxicity(
        documents(spark, rows), frame(spark, LABEL_SCHEMA, [(1, 1)])
    )
    assert trained_model.scores(pa.array(["any text", ""])).tolist() == [score, 0]
