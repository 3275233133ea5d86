"""Encode documents as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from loadgate.llm.tasks import (
    lengths_to_offsets,
    pack,
    expand_run_lengths,
    ship_library,
    unpack,
)
from loadgate.llm.words import mix64
from loadgate.sources.filesystem import FileSystem

# Token ids pass between steps as binary values of this dtype: ``np.frombuffer(ids, ID_TYPE)``.
ID_TYPE = np.dtype("<u4")
# Target bytes of text per encode call, and the maximum number of words cached per worker.
ENCODE_BYTES = 2 << 20
REMEMBERED_WORDS = 1_000_000

_WORDS_PER_CALL = 128
# Byte role flags. A split point requires two adjacent bytes whose flags are adjacent bits.
_GAP, _VISIBLE, _LETTER, _MARK = 1, 2, 4, 8


def default_tokenizer() -> str:
    """Return the URI of the byte-level BPE tokenizer in the local ``TOKENIZER_DIR`` directory."""
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


class DocumentEncoder:
    """Tokenizes texts in tasks, appending ``end_id`` to each but no other special tokens."""

    def __init__(
        self, spark: SparkSession, tokenizer_file: str | None = None, end_id: int = 0
    ):
        ship_library(spark)
        path = tokenizer_file or default_tokenizer()
        definition = FileSystem(spark, path).read_text(path)
        self.end_id = end_id
        self.id_count = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, with per-text offsets."""
        ids, offsets = _get_encoder(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class PassthroughEncoder:
    """Passes each text directly to the tokenizer, without caching."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = []
        for text in texts.cast(pa.string()).to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            id_arrays.append(np.array(encoding.ids, ID_TYPE))
        return np.concatenate([np.empty(0, ID_TYPE), *id_arrays]), lengths_to_offsets(
            list(map(len, id_arrays))
        )


class WordCache:
    """Produces the same ids as a byte-level tokenizer, but only calls it for uncached words.

    Such a tokenizer never merges across the last space before a visible character, nor across
    a punctuation mark after a letter. Texts are split at these points, and the resulting words
    are looked up in bulk in a direct-mapped hash table (one word per slot).
    """

    def __init__(self, tokenizer: Tokenizer):
        self._direct = PassthroughEncoder(tokenizer)
        added = {
            i: t.content.encode()
            for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {i: token for token, i in tokenizer.get_vocab().items()} | added
        self._widths = np.array(
            [len(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
        )
        self._roles = _byte_roles(list(added.values()))
        self._words = self._ids = pa.array([b""], pa.binary())
        self._entries = np.zeros(4 * REMEMBERED_WORDS, np.int32)

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and isinstance(tokenizer.model, BPE)
            and not tokenizer.model.continuing_subword_prefix
            and not tokenizer.model.end_of_word_suffix
            and set(ByteLevel.alphabet()) <= tokenizer.get_vocab().keys()
            and not any(t.lstrip or t.rstrip or t.single_word for t in added)
            and not any(set(t.content) & set(" \n") for t in added)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts)
        is_split = self._safe_cuts(data, text_offsets)
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        words = pack(data, split_points).dictionary_encode()
        ids, word_offsets = unpack(self._look_up(words.dictionary).take(words.indices))
        offsets = (
            word_offsets[np.searchsorted(split_points, text_offsets)]
            // ID_TYPE.itemsize
        )
        return ids.view(ID_TYPE), offsets

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        roles = np.frombuffer(data.tobytes().translate(self._roles), np.uint8)
        pair_flags = roles[:-1] & (roles[1:] >> 1)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = pair_flags & _GAP
        # Don't pair a text's trailing space with the first character of the next text.
        is_split[offsets[offsets > 0] - 1] = False
        is_split[1:-1] |= (pair_flags & _LETTER) > 0
        return is_split

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Frequent words tend to be cached early, so evict the newer half of the cache.
        while (
            len(self._words) > REMEMBERED_WORDS
            or self._ids.nbytes > 32 * REMEMBERED_WORDS
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
            self._entries[self._entries >= half] = 0
        slots = _hash_words(words) % np.uint64(len(self._entries))
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        entries[misses] = self._entries[slots[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        self._ids = pa.concat_arrays([self._ids, self._ask(words.take(misses))])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(entries)

    def _ask(self, words: pa.Array) -> pa.Array:
        """Tokenize words, concatenating those that can't merge to save costly tokenizer calls."""
        data, offsets = unpack(words)
        is_break = ~self._safe_cuts(data, offsets)[offsets]
        is_break[::_WORDS_PER_CALL] = True
        ids, _ = self._direct.encode(pack(data, offsets[is_break]))
        return pack(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets)
        )


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = unpack(words)
    _, positions = expand_run_lengths(np.diff(offsets))
    return np.add.reduceat(mix64((positions << 8 | data).view(np.uint64)), offsets[:-1])


def _byte_roles(added_tokens: list[bytes]) -> bytes:
    """Build a lookup table of role flags per byte, omitting roles that affect an added token."""
    # In UTF-8, every non-ASCII whitespace character starts with C2, E1, E2 or E3.
    visible = {*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)}
    roles = {
        _GAP: set(b" \n"),
        _VISIBLE: visible - {token[0] for token in added_tokens},
        _LETTER: set(string.ascii_letters.encode()),
        _MARK: set(string.punctuation.encode()) - set(b"".join(added_tokens)),
    }
    return bytes(
        sum(role for role in roles if byte in roles[role]) for byte in range(256)
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordCache | PassthroughEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        WordCache(tokenizer)
        if WordCache.suits(tokenizer)
        else PassthroughEncoder(tokenizer)
    )
