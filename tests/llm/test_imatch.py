"""Tests for the I-Match lexicon against reference counts, and for fingerprint sensitivity to text changes."""

import math
import random
import re
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from inkledger.llm.imatch import (
    NUM_SUBSETS,
    format_fingerprint,
    build_lexicon,
    likeness,
    add_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_conflicting_columns,
    table,
    with_clashing_columns,
    random_words,
)
from tests.support import get_physical_plan, sorted_rows

RNG = random.Random(1)
VOCABULARY = random_words(RNG, 3000)
TEXTS = [" ".join(["the", "and", *RNG.sample(VOCABULARY, 120)]) for _ in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_corpus(spark, TEXTS + EDGE_CASE_TEXTS))


def compare_pairs(spark, lexicon, pairs) -> list:
    df = table(spark, "a string, b string", pairs)
    df = add_signatures(
        add_signatures(df, lexicon, text="a", output="x"), lexicon, text="b", output="y"
    )
    is_match = col("x")[0] == col("y")[0]
    return df.select(
        is_match.alias("same"), likeness(col("x"), col("y")).alias("likeness")
    ).collect()


def test_lexicon_contains_terms_within_idf_range(lexicon):
    texts = TEXTS + EDGE_CASE_TEXTS
    doc_freqs = Counter(
        term for text in texts for term in set(re.findall(r"\w+", (text or "").lower()))
    )
    idfs = [math.log(len(texts) / count) for count in doc_freqs.values() if count > 1]
    expected = sorted(idf for idf in idfs if 2 <= idf <= 10)
    assert [idf for (idf,) in sorted_rows(lexicon.terms, "idf")] == pytest.approx(
        expected
    )
    assert 0 < len(expected) < len(idfs)


def test_matching_ignores_order_case_repeats_and_terms_outside_idf_range(
    spark, lexicon
):
    tokens = TEXTS[0].split()[2:]
    variants = [
        " ".join(reversed(tokens)),
        ", ".join(tokens * 300).upper(),
        TEXTS[0] + " the unheardofword",
    ]
    assert (
        compare_pairs(spark, lexicon, [(TEXTS[0], variant) for variant in variants])
        == [(True, 1.0)] * 3
    )


def test_subset_signatures_tolerate_edit_that_changes_first_signature(spark, lexicon):
    ((is_match, score),) = compare_pairs(
        spark, lexicon, [(TEXTS[0], " ".join([TEXTS[0], *TEXTS[1].split()[:6]]))]
    )
    assert not is_match and 0.8 < score < 1


@pytest.mark.parametrize("length", [20, 200, 1400])
def test_likeness_estimates_jaccard_similarity_at_any_length(spark, lexicon, length):
    for overlap, jaccard in ((length * 3 // 4, 0.6), (0, 0)):
        term_lists = [
            [f"t{seed}x{n}" for n in range(2 * length - overlap)] for seed in range(60)
        ]
        pairs = [
            (" ".join(terms[:length]), " ".join(terms[-length:]))
            for terms in term_lists
        ]
        assert fmean(
            row.likeness for row in compare_pairs(spark, lexicon, pairs)
        ) == pytest.approx(jaccard, abs=0.12)


def test_out_of_lexicon_texts_differ_and_texts_without_terms_match(spark, lexicon):
    pairs = [("qqq1 qqq2", "qqq3 qqq4"), (None, "!!!"), ("", TEXTS[0])]
    assert compare_pairs(spark, lexicon, pairs) == [
        (False, 0.0),
        (True, 1.0),
        (False, 0.0),
    ]


def test_heavily_duplicated_text_does_not_affect_lexicon_or_near_duplicate_scores(
    spark, lexicon
):
    texts = TEXTS + EDGE_CASE_TEXTS
    base_terms = TEXTS[0].split()[2:]
    skewed_lexicon = build_lexicon(
        make_corpus(spark, texts + [TEXTS[0]] * (len(texts) // 2))
    )
    # Each near-duplicate keeps 90 of the 120 words and adds 30 others, for a Jaccard similarity of about 0.6.
    pairs = [
        (
            TEXTS[0],
            " ".join(random.Random(n).sample(base_terms, 90) + TEXTS[n].split()[-30:]),
        )
        for n in range(1, 61)
    ]
    assert fmean(
        row.likeness for row in compare_pairs(spark, skewed_lexicon, pairs)
    ) == pytest.approx(0.6, abs=0.12)
    assert sorted_rows(skewed_lexicon.terms) == sorted_rows(lexicon.terms)


@pytest.mark.parametrize("max_shipped_terms", [10, 10_000])
def test_falls_back_to_all_terms_when_either_text_has_too_few_lexicon_terms(
    spark, max_shipped_terms
):
    # A third of the rows are synthetic near-duplicates. Each is distinct, so their terms are too common for the lexicon.
    common_text = " ".join(f"common{i}" for i in range(120))
    docs = make_corpus(spark, TEXTS + [f"{common_text} copy{i}" for i in range(100)])
    near_duplicate = " ".join([common_text, *TEXTS[1].split()[:12]])
    corpus_lexicon = build_lexicon(docs, max_shipped_terms=max_shipped_terms)
    forward, reverse = compare_pairs(
        spark,
        corpus_lexicon,
        [(common_text, near_duplicate), (near_duplicate, common_text)],
    )
    assert 0.7 < forward.likeness == reverse.likeness < 1
    assert compare_pairs(spark, corpus_lexicon, [(common_text, TEXTS[1])]) == [
        (False, 0.0)
    ]


def test_formatted_fingerprint_ignores_terms_outside_idf_range(spark, lexicon):
    signatures_df = add_signatures(
        make_corpus(spark, [TEXTS[0], TEXTS[0] + " unheardofword"]), lexicon
    )
    ((fingerprint,),) = (
        signatures_df.select(format_fingerprint(col("signatures"))).distinct().collect()
    )
    assert len(fingerprint.split("-")) == NUM_SUBSETS


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(
    spark, lexicon, shuffled_plans
):
    joined_lexicon = build_lexicon(
        make_corpus(spark, TEXTS + EDGE_CASE_TEXTS), max_shipped_terms=10
    )
    docs = with_clashing_columns(make_corpus(spark, TEXTS[:20] + EDGE_CASE_TEXTS))
    results = [
        add_signatures(docs.union(docs), lex) for lex in (lexicon, joined_lexicon)
    ]
    assert "Exchange" not in get_physical_plan(
        results[0]
    ) and "Join" in get_physical_plan(results[1])
    broadcast_rows, join_rows = (df.orderBy("doc_id").collect() for df in results)
    assert broadcast_rows == join_rows and preserves_conflicting_columns(join_rows)
    assert join_rows[40].text is None and join_rows[40].signatures == [0] * NUM_SUBSETS


def test_empty_lexicon_still_produces_signatures(spark):
    empty_lexicon = build_lexicon(make_corpus(spark, []))
    assert add_signatures(make_corpus(spark, []), empty_lexicon).collect() == []
    assert compare_pairs(spark, empty_lexicon, [("a b", "B A")]) == [(True, 1.0)]
