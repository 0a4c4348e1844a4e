"""Tests for toxicity scoring on synthetic and held-out texts. The small corpora use made-up insults."""

import random
import zlib
from statistics import fmean

import pytest

from inkledger.llm import queries, toxicity
from inkledger.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_conflicting_columns,
    read_sample_rows,
    table,
    with_clashing_columns,
    random_words,
)
from tests.support import get_physical_plan, sample_folder

LABEL_SCHEMA = "doc_id long, toxic int"
VOCABULARY = random_words(random.Random(1), 500)
INSULTS = ["grobnik", "zlurfhead", "wazzock"]


def generate_text(seed: int, toxic: bool, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choices(VOCABULARY, k=num_words) + rng.choices(INSULTS, k=2 * toxic)
    )


def score_texts(spark, model, texts) -> list[float]:
    return [
        row.score for row in score_toxicity(make_corpus(spark, texts), model).collect()
    ]


@pytest.fixture(
    scope="module", params=[8_000_000, 40_000], ids=["one shard", "several shards"]
)
def model(request, spark):
    docs = make_corpus(
        spark,
        [generate_text(seed, seed % 8 == 0) for seed in range(320)] + EDGE_CASE_TEXTS,
    )
    labels = [(seed, int(seed % 8 == 0)) for seed in range(320)] + [
        (320, 0),
        (0, 1),
        (None, 1),
        (321, None),
        (322, 7),
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_SHARD_CHARS", request.param)
        return train_toxicity_model(
            *map(
                with_clashing_columns,
                (docs, table(spark, LABEL_SCHEMA, [*labels, (999, 1)])),
            )
        )


def test_classifies_unseen_texts(spark, model):
    scores = score_texts(
        spark, model, [generate_text(seed, seed % 2 == 0) for seed in range(1000, 1060)]
    )
    assert [score >= 0.5 for score in scores] == [True, False] * 30


def test_detects_insults_at_end_of_long_text_and_in_spelling_variants(spark, model):
    texts = [
        generate_text(1, False, 200_000),
        generate_text(1, True, 200_000),
        "you GROBNIKS!!! such zlurfheads",
    ]
    assert [score >= 0.5 for score in score_texts(spark, model, texts)] == [
        False,
        True,
        True,
    ]


def test_edge_case_texts_score_low_and_plan_has_no_shuffle(spark, model):
    docs = with_clashing_columns(make_corpus(spark, EDGE_CASE_TEXTS))
    scored_df = score_toxicity(docs.withColumn("score", docs.text), model)
    rows = scored_df.collect()
    assert all(0 <= row.score < 0.5 for row in rows) and preserves_conflicting_columns(
        rows
    )
    assert score_texts(spark, model, []) == [] and "Exchange" not in get_physical_plan(
        scored_df
    )


@pytest.mark.parametrize(
    ("labels", "wanted"),
    [([], 0), ([(0, 0)], 0), ([(0, 1)], 1), ([(0, 0), (1, 1)], 0.5)],
)
def test_uninformative_training_data_predicts_class_prior(spark, labels, wanted):
    trained_model = train_toxicity_model(
        make_corpus(spark, [None, ""]), table(spark, LABEL_SCHEMA, labels)
    )
    assert score_texts(spark, trained_model, ["some text"]) == pytest.approx(
        [wanted], abs=0.01
    )


def test_precision_and_recall_on_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = queries.toxicity_scores(spark, sample_folder("sf0.1")).collect()
    assert len(rows) == 10_000
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    predictions_and_labels = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        fmean(label for predicted, label in predictions_and_labels if predicted) > 0.9
    )
    assert (
        fmean(predicted for predicted, label in predictions_and_labels if label) > 0.85
    )
