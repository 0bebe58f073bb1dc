"""Batch text tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tarnhouse.llm.arrays import binary_array, flatten_binary
from tarnhouse.llm.texts import WorkerSingleton

TOKEN_DTYPE = np.dtype("<u4")

# Per-worker cache limits (about 100 MB in total): maximum number of text pieces and maximum bytes per piece.
MEMO_PIECES, MEMO_PIECE_BYTES = 690_000, 48

# Normalizer and pre-tokenizer configs for two families of BPE tokenizers. Neither merges across word boundaries.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
_BYTE_LEVEL_PIPELINE = (None, _BYTE_LEVEL | {"use_regex": True})
_NORMALIZING_PIPELINE = (
    {"type": "Sequence", "normalizers": _NORMALIZERS},
    {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS},
)

_PUNCTUATION = b'!"#$%&)*,.:;?'
_PLAIN_WORD_PATTERN = " ?[A-Za-zÀ-ÖØ-öø-ÿ]+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> WorkerSingleton["Encoder"]:
    """Return an :class:`Encoder` for use in tasks. The file contents are broadcast, so executors need no local copy."""
    return WorkerSingleton(
        spark, Encoder, Path(path).read_text(encoding="utf-8"), end_id
    )


class Encoder:
    """Encodes each text as the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    Most words in a corpus repeat. If the tokenizer encodes words independently, texts are split at word
    boundaries and only cache misses are tokenized. Otherwise each text is tokenized whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._memo: dict[bytes, bytes] = {}
        self._is_plain = re.compile(_PLAIN_WORD_PATTERN).fullmatch
        self._by_words = _treats_words_independently(json.loads(tokenizer_json))
        self._model_spelling = (
            _model_spelling(self._tokenizer, self._is_plain) if self._by_words else {}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts given as UTF-8 bytes. Return the flattened token ids and each text's start offset."""
        data, text_offsets = flatten_binary(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_lookups = zip(
            distinct_pieces, list(map(self._memo.get, distinct_pieces)), strict=True
        )
        encoded = [
            self._encode_piece(piece) if ids is None else ids
            for piece, ids in cache_lookups
        ]
        ids, byte_offsets = flatten_binary(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        offsets = (
            byte_offsets[np.searchsorted(piece_offsets, text_offsets)]
            // TOKEN_DTYPE.itemsize
        )
        return np.insert(
            ids.view(TOKEN_DTYPE), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if self._by_words and self._is_plain(text):
            ids = [
                token.id
                for token in self._tokenizer.model.tokenize(
                    text.translate(self._model_spelling)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        encoded = array("I", ids).tobytes()
        if len(piece) <= MEMO_PIECE_BYTES:
            if len(self._memo) >= MEMO_PIECES:
                self._memo.clear()
            self._memo[piece] = encoded
        return encoded


def _treats_words_independently(config: dict) -> bool:
    delimiters = set(_PUNCTUATION.decode() + " \n")
    added_tokens_are_safe = all(
        not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and delimiters.isdisjoint(token["content"])
        and not token["content"].isalpha()
        for token in config["added_tokens"]
    )
    pipeline = (config["normalizer"], config["pre_tokenizer"])
    return (
        added_tokens_are_safe
        and pipeline in (_BYTE_LEVEL_PIPELINE, _NORMALIZING_PIPELINE)
        and not config["model"].get("dropout")
    )


def _model_spelling(
    tokenizer: Tokenizer, is_plain_word: Callable[[str], object]
) -> dict[int, str]:
    """Map each plain-word character to its normalized, pre-tokenized form. Neither step splits a plain word."""
    translation_table = {}
    for character in [" ", *filter(is_plain_word, map(chr, range(256)))]:
        normalized = (
            tokenizer.normalizer.normalize_str(character)
            if tokenizer.normalizer
            else character
        )
        translation_table[ord(character)] = "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )
    return translation_table


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(data)``, marking those no token can span regardless of context.

    It is safe to split between a visible character and a space or newline, after a newline between visible
    characters, and between a letter and punctuation. Only ASCII and the Latin-1 letters are recognised.
    """
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    # The UTF-8 lead byte C3 covers À to ÿ, which are all letters except the signs × and ÷.
    is_letter[1:] |= (
        (data[:-1] == 0xC3) & (data[1:] & 0xC0 == 0x80) & (lowercased[1:] != 0xB7)
    )
    is_visible = is_letter | ((data > 0x20) & (data < 0x7F))
    is_newline = data == ord("\n")
    is_punctuation = np.zeros(len(data), bool)
    for mark in _PUNCTUATION:
        is_punctuation |= data == mark
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & ((data == ord(" ")) | is_newline)[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_boundary
