"""Tests for the vectorized word splitter and tokenizer cache against reference implementations."""

import os
import re
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadgate.llm import tokens
from loadgate.llm.words import HashSet, SplitMode, split_words
from tests.llm.corpus import LONG_TEXT

# Synthetic fragments whose combinations cover every kind of word boundary.
FRAGMENTS = [
    *[
        "a",
        "It",
        "é",
        "É",
        "7",
        "'s",
        "'",
        "'ll",
        ".",
        "!?",
        "<",
        "|",
        "中",
        "😀",
        "\x00",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
    ],
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
)


def load(filename):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))


@pytest.fixture(scope="module")
def tokenizer():
    return load("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def forgetful_cache(tokenizer):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "REMEMBERED_WORDS", 50)
        yield tokens.WordCache(tokenizer)


@settings(max_examples=600, deadline=None)
@given(TEXTS)
def test_cached_ids_match_tokenizer(tokenizer, forgetful_cache, texts):
    ids, offsets = forgetful_cache.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_only_byte_level_tokenizers_are_cached(tokenizer):
    assert tokens.WordCache.suits(tokenizer)
    assert not tokens.WordCache.suits(load("word_bpe_49k.json"))


@settings(deadline=None)
@given(TEXTS, st.sampled_from(SplitMode))
def test_splits_words_at_character_class_boundaries(texts, split_mode):
    def classify_character(character):
        return 0 if character.isspace() else split_mode.value[not character.isalnum()]

    expected = [
        ["".join(run) for key, run in groupby(text, classify_character) if key]
        for text in texts
    ]
    words = split_words(pa.array(texts, pa.string()), split_mode)
    actual = [
        [
            text[slice(*words.span(n, word_index, word_index))]
            for word_index in range(*words.bounds[n : n + 2])
        ]
        for n, text in enumerate(texts)
    ]
    assert actual == expected
    lowercased = [word.lower() for doc_words in actual for word in doc_words]
    assert (
        len(set(lowercased))
        == len(set(words.hashes))
        == len(set(zip(lowercased, words.hashes)))
    )


def test_ngrams_do_not_cross_document_boundaries():
    words = split_words(pa.array(["one two", LONG_TEXT, "three"]), SplitMode.ON_SPACE)
    ngrams, start_indices = words.ngrams(3)
    expected_words = re.findall(r"\S+", LONG_TEXT)
    assert len(set(ngrams)) == len(
        set(zip(expected_words, expected_words[1:], expected_words[2:]))
    )
    assert set(words.text_of(start_indices)) == {1}


@pytest.mark.parametrize("members", [[], [5], [2**64 - 1, 5, 5 + 2**40]])
def test_hash_set_finds_exactly_its_members(members):
    probes = np.array([5 + 2**41, 5, 0, 2**64 - 1], np.uint64)
    hash_set = HashSet(np.array(members, np.uint64))
    probe_indices, member_indices = hash_set.find(probes)
    assert probes[probe_indices].tolist() == [
        probe for probe in probes.tolist() if probe in members
    ]
    assert (hash_set.hashes[member_indices] == probes[probe_indices]).all()
