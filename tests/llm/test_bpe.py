"""Tests for byte-level BPE, using the tokenizers library as the reference."""

import copy
import json
import os
import random
import sys
from pathlib import Path

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_rows,
)
from voltmere.llm import bpe, queries
from voltmere.sources.tables import create_metadata_df

FRAGMENTS = st.sampled_from(
    ["'s", "'LL", " ", "  ", "\n", "a", "aa", "the", "0", "<|endoftext|>"]
)
CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"])


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return queries.default_vocabulary()


@given(text=st.lists(FRAGMENTS | CHARACTERS, max_size=30).map("".join))
@settings(deadline=None, database=None, max_examples=500)
def test_encode_matches_reference_for_arbitrary_text(library, vocabulary, text):
    assert vocabulary.encode([text.encode()])[0].to_pylist() == [
        library.encode(text).ids
    ]


def test_pre_tokenize_matches_reference_for_all_letters_and_numbers(library):
    chars = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    for batch_start in range(0, len(chars), 1000):
        text = "".join(
            f"a{char}1{char}!" for char in chars[batch_start : batch_start + 1000]
        )
        spans = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert bpe.pre_tokenize(text) == [text[start:stop] for start, stop in spans]


def test_encode_matches_reference_for_contraction_after_new_unicode_letter(
    library, vocabulary
):
    text = "it\U000323b0's \u088f'll"
    assert vocabulary.encode([text.encode()])[0].to_pylist() == [
        library.encode(text).ids
    ]


def test_encode_matches_reference_for_concatenated_tokens(library, vocabulary):
    rng = random.Random(1)
    texts = [
        library.decode(rng.choices(range(50_000), k=6)).replace(" ", "")
        for _ in range(3000)
    ]
    texts += [char * length for char in "a=-. 0" for length in range(1, 140)]
    (token_ids,) = vocabulary.encode([text.encode() for text in texts])
    assert token_ids.to_pylist() == [library.encode(text).ids for text in texts]


def test_edge_case_texts_round_trip(spark, library, vocabulary):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "a<|endoftext|> b <|endoftext", "ab" * 100_000])
    )
    decoded_df = bpe.decode_tokens(
        bpe.encode_texts(documents(spark, rows), vocabulary), vocabulary
    )
    expected = {
        doc_id: (library.encode(text or "").ids, text or "") for doc_id, text in rows
    }
    assert collect_by_doc_id(decoded_df, "token_ids", "decoded") == expected
    single_pass_df = bpe.encode_and_decode(documents(spark, rows), vocabulary)
    assert collect_by_doc_id(single_pass_df, "token_ids", "decoded") == expected


def test_decode_handles_invalid_token_sequences(spark, library, vocabulary):
    rng = random.Random(2)
    rows = [
        (i, rng.choices([*range(94, 256), 50_256, 99_999], k=8)) for i in range(300)
    ]
    expected = {i: library.decode(ids, skip_special_tokens=False) for i, ids in rows}
    edge_cases = [(-1, None), (-2, []), (-3, [None, -5, 64])]
    tokens_df = create_metadata_df(
        spark, rows + edge_cases, "doc_id long, token_ids array<int>"
    )
    actual = collect_by_doc_id(bpe.decode_tokens(tokens_df, vocabulary), "decoded")
    assert actual == expected | {-1: "", -2: "", -3: "a"}


def test_rejects_unsupported_tokenizer_config(tokenizer_file):
    config = json.loads(tokenizer_file.read_text("utf-8"))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(config | {"normalizer": {"type": "Lowercase"}})


def test_round_trip_report_matches_reference_on_sample_data(spark, small_dir, library):
    expected = {}
    for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text"):
        ids = library.encode(text).ids
        expected[doc_id] = (
            len(ids),
            plain.sha256(",".join(map(str, ids))),
            plain.sha256(text),
        )
    report_df = queries.token_round_trip(spark, small_dir)
    assert (
        collect_by_doc_id(report_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


@given(
    texts=st.lists(st.text("'strevml \n\xa01é!", max_size=8) | FRAGMENTS, max_size=8)
)
@settings(deadline=None, database=None, max_examples=1000)
def test_texts_in_batch_are_encoded_independently(library, vocabulary, texts):
    (token_ids,) = vocabulary.encode([text.encode() for text in texts])
    assert token_ids.to_pylist() == [library.encode(text).ids for text in texts]


def test_uncached_words_are_batch_encoded(library, vocabulary, monkeypatch):
    calls = []
    monkeypatch.setattr(
        bpe.Vocabulary, "_encode_piece", lambda _, word: calls.append(word) or b""
    )
    text = generate_text(random.Random(3), 30_000)
    (token_ids,) = copy.copy(vocabulary).encode([text.encode()])
    assert not calls
    assert token_ids.to_pylist() == [library.encode(text).ids]


def test_small_cache_does_not_change_token_ids(library, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 8)
    monkeypatch.setattr(bpe, "_PAIR_SLOTS", 8)
    rng = random.Random(4)
    small_cache_vocab = copy.copy(vocabulary)
    for text in (f"{generate_text(rng, 200)}<|endoftext|>" for _ in range(3)):
        assert small_cache_vocab.encode([text.encode()])[0].to_pylist() == [
            library.encode(text).ids
        ]
