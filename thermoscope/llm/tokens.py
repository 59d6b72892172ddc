"""Encoding of full texts to token ids, using a ``tokenizers`` vocabulary file."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from thermoscope.llm.words import (
    IS_ALPHANUMERIC,
    to_binary_array,
    make_byte_lookup,
    sizes_to_offsets,
    to_bytes_and_offsets,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Token ids are passed between operators as binary values of this dtype, for ``numpy.frombuffer``.
TOKEN_ID_DTYPE = np.dtype("<u4")

ENCODE_BYTES = 4 << 20
MAX_KNOWN_BYTES = 48 << 20

_WORDS_PER_CALL = 64
_TRAILING_MARKS = '.,;:!?)"#$%&*'
_IS_TRAILING_MARK = make_byte_lookup(_TRAILING_MARKS)
# Bytes that may start whitespace: ASCII controls, space, and UTF-8 lead bytes of Unicode spaces.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Encodes batches of texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the start of a word, and most words in a corpus repeat. For
    such vocabularies, texts are pre-split at safe boundaries and looked up in a word cache of about
    ``MAX_KNOWN_BYTES``, so only cache misses reach the tokenizer. Others encode the full texts.

    ``path`` is read on the driver, and defaults to ``DEFAULT_VOCABULARY`` in the directory given
    by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
        )
        self._definition = vocab_path.read_text(encoding="utf-8")
        settings = json.loads(self._definition)
        vocabulary = settings["model"]["vocab"]
        added_tokens = settings["added_tokens"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        self.largest_id = max([*ids, *(token["id"] for token in added_tokens)])
        self._works_by_word = _supports_presplitting(settings)
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and text offsets, with ``end_id`` after each text. Nulls encode as empty."""
        if self._works_by_word:
            data, text_offsets = to_bytes_and_offsets(texts)
            is_boundary = _safe_split_mask(data)
            is_boundary[text_offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            words = to_binary_array(data, word_offsets).dictionary_encode()
            id_bytes, offsets = to_bytes_and_offsets(
                self._ids_of(words.dictionary).take(words.indices)
            )
            ids = id_bytes.view(TOKEN_ID_DTYPE)
            offsets = (
                offsets[np.searchsorted(word_offsets, text_offsets)]
                // TOKEN_ID_DTYPE.itemsize
            )
        else:
            ids, offsets = self._encode_whole(texts.fill_null(""))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, caching those seen first as they tend to be frequent."""
        # Build the hash table on the smaller side.
        indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        is_hit = indices >= 0
        is_miss = np.ones(len(words), bool)
        is_miss[indices[is_hit]] = False
        new_words = words.filter(is_miss)
        new_entries = pa.table(
            {"word": new_words, "ids": self._encode_words(new_words)}
        )
        ids = pa.concat_tables([self._known.filter(is_hit), new_entries])[
            "ids"
        ].combine_chunks()
        if self._known.nbytes < MAX_KNOWN_BYTES and len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(
            np.argsort(np.concatenate([indices[is_hit], np.flatnonzero(is_miss)]))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode consecutive words as one text where safe, then split the token ids by word."""
        data, word_offsets = to_bytes_and_offsets(words)
        is_run_start = ~_safe_split_mask(data)[word_offsets]
        is_run_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            to_binary_array(data, word_offsets[is_run_start]).view(pa.string())
        )
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return ids, sizes_to_offsets([len(encoding) for encoding in encodings])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens have one character per byte."""
        sizes = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            sizes[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes


def _supports_presplitting(settings: dict) -> bool:
    """Return whether input reaches a byte-level BPE unchanged and no added token spans a split."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            set(token["content"]) & set(f" \n{_TRAILING_MARKS}")
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in settings["added_tokens"]
        )
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where the byte-level pre-tokenizer splits in any context.

    It always splits before a space or line feed not preceded by whitespace, and before a
    punctuation mark preceded by an ASCII letter or digit.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    punct_offsets = np.flatnonzero(_IS_TRAILING_MARK[data[1:]]) + 1
    is_boundary[punct_offsets[IS_ALPHANUMERIC[data[punct_offsets - 1]]]] = True
    space_offsets = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_char_offsets = space_offsets - 1
    for _ in range(3):
        prev_char_offsets -= (data[prev_char_offsets] & 0xC0) == 0x80
    is_boundary[space_offsets[~_MAY_START_WHITESPACE[data[prev_char_offsets]]]] = True
    return is_boundary
