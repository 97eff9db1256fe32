"""Test BPE against the tokenizers library and a naive merge implementation."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    create_df,
    get_executed_plan,
    generate_text,
)
from tillhouse.llm import bpe
from tillhouse.llm.queries import TOKENIZER_FILE, load_default_vocabulary

WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    *WHITE_SPACE,
    *"  \n\nas1.,!'<|éр中\U0001f600",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def test_codec_encoding_matches_tokenizers_library(vocabulary, library):
    encoder = bpe.Codec(vocabulary)
    assigned_chars = st.characters(exclude_categories=["Cs", "Cn"])

    @settings(max_examples=500, deadline=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | assigned_chars).map("".join),
            max_size=4,
        )
    )
    def check_encoding(texts):
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == expected

    check_encoding()


def test_pretokenization_matches_tokenizers_library(library):
    def matches_library(code: int) -> bool:
        text = f"a{chr(code)}1{chr(code)}!{chr(code)}'s"
        expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        return [
            match.span() for match in bpe.PRETOKENIZE_PATTERN.finditer(text)
        ] == expected

    planes_with_letters = [*range(0xD800), *range(0xE000, 0x40000)]
    assert [
        hex(code) for code in planes_with_letters if not matches_library(code)
    ] == []


def test_merges_leftmost_lowest_rank_pair_first(vocabulary):
    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(st.text("aet=", min_size=1, max_size=70))
    def check_merge(word):
        ids = [vocabulary.byte_ids[byte] for byte in word.encode()]
        ranks = vocabulary.pair_ranks
        while pairs := [
            (ranks[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in ranks
        ]:
            rank, i = min(pairs)
            ids[i : i + 2] = [vocabulary.merged_ids[rank]]
        assert vocabulary.merge(word.encode()) == ids

    check_merge()


def test_full_word_cache_does_not_affect_encoding(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_WORDS", 10)
    encoder = bpe.Codec(vocabulary)
    text = generate_text(0, 500)
    assert (
        encoder.encode(pa.array([text] * 2)).to_pylist()
        == [library.encode(text).ids] * 2
    )
    assert len(encoder.remembered) == 10


def test_encode_decode_round_trip(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a" * 100_001,
        generate_text(0, 50_000),
        "x <|endoftext|>'s",
    ]
    encoded_df = bpe.encode(
        documents(spark, [(None, text) for text in texts]), vocabulary
    )
    decoded_df = bpe.decode(encoded_df, vocabulary, "decoded")
    assert "Exchange" not in get_executed_plan(decoded_df)
    rows = collect(decoded_df)
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert all(
        row["token_ids"] == library.encode(row["text"] or "").ids for row in rows
    )


def test_decode_handles_null_and_invalid_ids(spark, vocabulary, library):
    partial_char_ids = library.encode("\U0001f600").ids[:1]
    id_lists = [None, [], [64, None, -1, 60_000, 50_256], partial_char_ids]
    df = create_df(spark, [(ids,) for ids in id_lists], token_ids=pa.list_(pa.int32()))
    texts = [row["text"] for row in collect(bpe.decode(df, vocabulary))]
    assert texts == ["", "", "a<|endoftext|>", library.decode(partial_char_ids)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
