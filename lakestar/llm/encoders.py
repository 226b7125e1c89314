"""Tokenizer wrappers for Spark tasks: ``.json`` files use the tokenizers library, ``.model`` files use sentencepiece.

Texts are encoded in full, without truncation, padding, or BOS, EOS or other added tokens. Special-token strings inside
a text get the library's default handling. Invalid UTF-8 is decoded as the replacement character.
"""

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakestar.llm.arrays import (
    to_bytes_list,
    sizes_to_offsets,
    byte_mask,
    flatten_texts,
    span_indices,
    split_words,
    to_text_array,
)
from lakestar.llm.executors import prepare_workers

# Each worker caches the token ids of up to this many short words, using about 40 MB.
WORD_CACHE_SIZE = 300_000
MAX_CACHED_WORD_BYTES = 24

# Most words contain only these ASCII and Latin-1 letters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# Normalisers that neither remove whitespace nor operate across it, and split pattern alternatives that never match it.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_NON_WHITESPACE_PATTERN = re.compile(
    r"'[a-z]+|\[(?:\\p\{[LN]\})+\]\+?|\[\^\\s(?:\\p\{[LN]\})*\]\+?"
)


class AlignedEncoding(NamedTuple):
    """A text's token ``ids``, with the ``first_token`` and ``first_char`` of each independently encoded pre-token."""

    ids: list[int]
    first_token: list[int]
    first_char: list[int]


class JsonEncoder:
    """Encoder for a tokenizers file. ``margin`` is the length of the longest added token (matched before splitting)."""

    def __init__(self, definition: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self.margin = max(
            (len(token["content"]) for token in config["added_tokens"]), default=1
        )
        self.is_wordwise = _is_whitespace_insensitive(config)
        self._remembered: dict[bytes, bytes] = {}
        self._merge = self._tokenizer.model.tokenize
        reserved_chars = {
            "'",
            *"".join(token["content"] for token in config["added_tokens"]),
        }
        self._marks = "".join(
            char for char in string.punctuation if char not in reserved_chars
        )
        self._spelling = self._spell_letters() if self.is_wordwise else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array and its row offsets.

        A tokenizer that drops whitespace encodes words independently of context, so each distinct word is encoded once.
        """
        if not self.is_wordwise:
            encodings = self._tokenizer.encode_batch_fast(
                _decode_texts(texts), add_special_tokens=False
            )
            return _to_ragged_array([encoding.ids for encoding in encodings])
        words = split_words(self._with_marks_apart(texts) if self._spelling else texts)
        packed_ids = self._packed_ids(to_bytes_list(words.spellings))
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        tokens_per_word = sizes[words.codes]
        ids = np.frombuffer(b"".join(packed_ids), np.uint32)[
            span_indices(sizes_to_offsets(sizes)[words.codes], tokens_per_word)
        ]
        return ids, sizes_to_offsets(tokens_per_word)[words.bounds]

    def _with_marks_apart(self, texts: pa.Array) -> pa.Array:
        """Insert a space between a letter and the punctuation that follows it.

        A pre-token ends there anyway, and splitting greatly reduces the number of distinct words.
        """
        data, offsets = flatten_texts(texts)
        punctuation_indices = np.flatnonzero(byte_mask(data, self._marks))
        split_indices = punctuation_indices[
            byte_mask(data[punctuation_indices - 1], string.ascii_letters)
        ]
        return to_text_array(
            np.insert(data, split_indices, ord(" ")),
            offsets + np.searchsorted(split_indices, offsets),
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        packed_ids = list(map(self._remembered.get, words))
        for index in [index for index, ids in enumerate(packed_ids) if ids is None]:
            word = words[index]
            packed_ids[index] = array(
                "I", self._word_ids(word.decode(errors="replace"))
            ).tobytes()
            if (
                len(self._remembered) < WORD_CACHE_SIZE
                and len(word) <= MAX_CACHED_WORD_BYTES
            ):
                self._remembered[word] = packed_ids[index]
        return packed_ids

    def _word_ids(self, word: str) -> list[int]:
        """Encode one word, passing it directly to the model where possible.

        Normalisation and pre-tokenization take three times as long as the model, so words of ``_LETTERS`` skip them.
        """
        if self._spelling and not word.strip(_LETTERS):
            return [token.id for token in self._merge(word.translate(self._spelling))]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _spell_letters(self) -> dict[int, str] | None:
        """Build a translation table from each of ``_LETTERS`` to its normalised, pre-tokenized form.

        Returns ``None`` unless a run of these letters between punctuation always forms a single pre-token.
        """

        def pre_tokenize(text: str) -> list[str]:
            normalised = (
                self._tokenizer.normalizer.normalize_str(text)
                if self._tokenizer.normalizer
                else text
            )
            return [
                pre_token
                for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalised
                )
            ]

        if any(
            token.content.isalpha()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            return None
        table = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
        punctuation = pre_tokenize(self._marks)
        is_single_pre_token = pre_tokenize(self._marks + _LETTERS + self._marks) == [
            *punctuation,
            _LETTERS.translate(table),
            *punctuation,
        ]
        return table if is_single_pre_token else None

    def locate(self, text: str) -> AlignedEncoding:
        """Encode a text with the offsets of its pre-tokens. Merges never cross pre-token boundaries."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        # A normaliser can expand one character into two words, whose boundary has no offset in the original text.
        starts = [
            i
            for i in range(1, len(word_ids))
            if word_ids[i] != word_ids[i - 1] and offsets[i - 1][1] <= offsets[i][0]
        ]
        return AlignedEncoding(encoding.ids, starts, [offsets[i][0] for i in starts])


class SentencePieceEncoder:
    """Encoder for a sentencepiece model. ``margin`` is the length of its longest piece."""

    _SPACE = "▁"

    def __init__(self, definition: bytes):
        self._processor = SentencePieceProcessor(model_proto=definition)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self.margin = max(map(len, pieces))
        self._splits_at_spaces = not any(
            self._SPACE in piece.lstrip(self._SPACE) for piece in pieces
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array and its row offsets."""
        return _to_ragged_array(
            self._processor.encode(_decode_texts(texts), num_threads=1)
        )

    def locate(self, text: str) -> AlignedEncoding:
        """Encode a text with offsets. Each run of spaces starts a pre-token, provided no piece has an inner space."""
        encoding = self._processor.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"] if self._splits_at_spaces else []
        starts = [
            i
            for i in range(1, len(pieces))
            if pieces[i][0] == self._SPACE != pieces[i - 1][-1]
        ]
        return AlignedEncoding(
            encoding["ids"], starts, [encoding["offsets"][i][0] for i in starts]
        )


Encoder = JsonEncoder | SentencePieceEncoder
_ENCODERS = {".json": JsonEncoder, ".model": SentencePieceEncoder}


def distribute_tokenizer(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file. Tasks call the returned function to get the encoder, loaded once per worker."""
    suffix = Path(path).suffix
    if suffix not in _ENCODERS:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(_ENCODERS)}, but {path} does not"
        )
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: _load(suffix, definition.value)


@lru_cache(maxsize=1)
def _load(suffix: str, definition: bytes) -> Encoder:
    return _ENCODERS[suffix](definition)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in to_bytes_list(texts)]


def _to_ragged_array(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), sizes_to_offsets(
        np.fromiter(map(len, id_lists), np.int64)
    )


def _is_whitespace_insensitive(config: dict) -> bool:
    """Return whether the config guarantees that a text's token ids are the concatenated ids of its words."""

    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    alternatives = splitter.get("pattern", {}).get("Regex", "").split("|")
    return (
        all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and (splitter.get("behavior"), splitter.get("invert")) == ("Removed", True)
        and all(map(_NON_WHITESPACE_PATTERN.fullmatch, alternatives))
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
