"""Tests that token IDs match a reference BPE implementation and that round trips are lossless."""

import base64
import hashlib
from dataclasses import replace
from itertools import pairwise

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from inkledger.llm import queries
from inkledger.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_tokens, encode_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_conflicting_columns,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import get_physical_plan, sorted_rows, sample_folder


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def uncut(tokenizer):
    return tokenizer.encoding().encode_ordinary


@pytest.fixture(scope="module")
def cut_everywhere(tokenizer):
    return replace(tokenizer, piece_chars=1).encoder()


def merge_by_rank(text: str, ranks: dict[bytes, int]) -> list[int]:
    ids = []
    for match in regex.findall(SPLIT_PATTERN, text):
        parts = [bytes([byte]) for byte in match.encode()]
        while candidates := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        ids += [ranks[part] for part in parts]
    return ids


def test_edge_case_texts_match_reference_bpe_and_round_trip(spark, tokenizer):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, tokenizer.ranks.splitlines())
    }
    docs = with_clashing_columns(make_corpus(spark, EDGE_CASE_TEXTS * 2))
    rows = decode_tokens(
        encode_texts(docs.withColumn("token_ids", docs.text), tokenizer), tokenizer
    ).collect()
    assert [row.token_ids for row in rows] == [
        merge_by_rank(text or "", ranks) for text in EDGE_CASE_TEXTS * 2
    ]
    assert [row.decoded for row in rows] == [
        (text or "").encode() for text in EDGE_CASE_TEXTS * 2
    ]
    assert preserves_conflicting_columns(rows)


@settings(deadline=None, max_examples=500)
@given(st.text(" \n\t\xa0\x1c\x85　'stlé李1²!😀", max_size=30))
def test_chunking_preserves_token_ids(uncut, cut_everywhere, text):
    assert cut_everywhere(text).tolist() == uncut(text)


@pytest.mark.parametrize("ending", ["", "word", " word", "\nword"])
def test_chunking_preserves_token_ids_for_long_whitespace_runs(
    uncut, cut_everywhere, ending
):
    text = "start" + " \n\n" * 50_000 + ending
    assert cut_everywhere(text).tolist() == uncut(text)


def test_very_long_texts_round_trip(spark, tokenizer):
    texts = ["many short words. " * 100_000, "x" * 1_200_000, " " * 1_200_000 + "end"]
    decoded_df = decode_tokens(
        encode_texts(make_corpus(spark, texts), tokenizer), tokenizer
    )
    assert decoded_df.filter("decoded = cast(text as binary)").count() == 3


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, tokenizer, uncut):
    id_lists = [uncut("😀")[:1], [], None, [1, None], [-1], [99_999]]
    rows = decode_tokens(
        table(spark, "token_ids array<int>", zip(id_lists, strict=True)), tokenizer
    ).collect()
    assert [row.decoded for row in rows] == [
        "😀".encode()[:3],
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        decode_tokens(
            encode_texts(make_corpus(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_round_trip_query_hashes_every_document_without_shuffle(spark, uncut):
    def build_expected_row(row):
        ids = uncut(row["text"])
        joined = " ".join(map(str, ids))
        return (
            row["doc_id"],
            len(ids),
            *(
                hashlib.sha256(text.encode()).hexdigest()
                for text in (joined, row["text"])
            ),
        )

    result = queries.token_round_trip(spark, sample_folder("sf0.01"))
    assert sorted_rows(result) == sorted(
        map(build_expected_row, read_sample_rows("documents"))
    )
    assert "Exchange" not in get_physical_plan(result)
