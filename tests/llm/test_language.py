"""Tests for codewords, decoding and held-out accuracy. The small corpora use synthetic languages."""

import random
import zlib
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from inkledger.llm import queries
from inkledger.llm.language import (
    LanguageModel,
    build_codewords,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_conflicting_columns,
    read_sample_rows,
    table,
    with_clashing_columns,
    random_words,
)
from tests.support import get_physical_plan, sorted_rows, sample_folder

LABELLED_SCHEMA = "text string, lang string"
ALPHABETS = dict(
    enumerate(
        [
            "abcdeo",
            "cdefgo",
            "ghijka",
            "klmnoa",
            "абвгде",
            "一二三四五",
            "opqrsé",
            "stuvwé",
        ]
    )
)


def generate_text(language: int, seed: int, num_words: int = 40) -> str:
    return " ".join(random_words(random.Random(seed), num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, seed), f"l{language}")
        for language in ALPHABETS
        for seed in range(20)
    ]
    rows += [(None, "mute"), ("123", "mute"), ("no label", None), *rows[:1] * 50]
    return train_language_model(
        with_clashing_columns(table(spark, LABELLED_SCHEMA, rows)), max_examples=15
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    codewords = build_codewords(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2))
        >= 0.3 * codewords.shape[1]
    )
    assert (abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors_and_applies_bit_weights():
    codewords = build_codewords(4)
    uniform_model = LanguageModel(
        tuple("abcd"), codewords, np.full(codewords.shape, 1 / 7), np.zeros(0)
    )
    for language, bit in np.ndindex(codewords.shape):
        margins = np.where(np.arange(7) == bit, -1.0, 1.0) * codewords[language]
        assert uniform_model.decode(margins, 0.1)[0] == "abcd"[language]
    midpoint = (codewords[0] + codewords[1]) / 2
    assert uniform_model.decode(midpoint, 0.1)[::2] == ("a", True)
    bit_weights = uniform_model.trust.copy()
    bit_weights[1] = abs(midpoint) / abs(midpoint).sum()
    assert LanguageModel(
        uniform_model.languages, codewords, bit_weights, np.zeros(0)
    ).decode(midpoint, 0.1)[::2] == ("b", False)


def test_identifies_language_of_unseen_texts(spark, model):
    texts = [
        generate_text(language, seed, 12)
        for language in ALPHABETS
        for seed in range(100, 110)
    ]
    rows = identify_languages(make_corpus(spark, texts), model).collect()
    assert [(row.lang_pred, row.ambiguous) for row in rows] == [
        (f"l{n // 10}", False) for n in range(80)
    ]


def test_predict_uses_full_text_and_flags_balanced_mix_as_ambiguous(model):
    assert (
        model.predict(
            f"{generate_text(0, 1, 15_000)} {generate_text(4, 1, 60_000)}", 0.1
        )[0]
        == "l4"
    )
    predictions = [
        model.predict(
            f"{generate_text(0, 1, count)} {generate_text(4, 1, 400 - count)}", 0.1
        )
        for count in range(0, 401, 2)
    ]
    ambiguous_indices = [
        index for index, (_, _, ambiguous) in enumerate(predictions) if ambiguous
    ]
    assert (
        ambiguous_indices
        and 60 < min(ambiguous_indices)
        and max(ambiguous_indices) < 140
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = with_clashing_columns(make_corpus(spark, EDGE_CASE_TEXTS))
    predictions_df = identify_languages(docs.withColumn("score", docs.text), model)
    rows = predictions_df.collect()
    assert [row.text for row in rows if row.lang_pred == "und"] == [
        None,
        "",
        " ",
        "\n",
        "\n\n\t",
        "1234 5678",
        "!!!",
    ]
    assert all(0 <= row.score <= 1 for row in rows) and preserves_conflicting_columns(
        rows
    )
    assert "mute" not in model.languages
    assert (
        get_physical_plan(predictions_df.filter("not ambiguous")).count(
            ") ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("rows", "wanted"), [([], ("und", 0.0)), ([("one", "only")], ("only", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, wanted):
    trained_model = train_language_model(table(spark, LABELLED_SCHEMA, rows))
    assert sorted_rows(
        identify_languages(make_corpus(spark, ["text"]), trained_model),
        "lang_pred",
        "score",
    ) == [wanted]
    assert identify_languages(make_corpus(spark, []), trained_model).collect() == []


def test_identifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = queries.read_table(spark, sample_folder("sf0.01"), "documents")
    masked_df = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'leak', lang) as lang"
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    rows = queries.language_predictions(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    assert {row.lang_pred for row in rows} == set(true_labels.values())
    assert (
        fmean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )
