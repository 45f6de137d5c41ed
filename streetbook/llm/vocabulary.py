"""BPE tokenizer definitions, and encoders for texts short enough to tokenize without chunking."""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from streetbook.llm.arrays import (
    code_points,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from streetbook.llm.merges import MergeTable
from streetbook.llm.words import split_words

# Normalizers and pre-tokenizers of a word-level BPE, which tokenizes whitespace-separated words independently.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Character classes under the split pattern. How a contextual character is tokenized depends on its neighbours.
_UNSEEN, _LETTER, _DIGIT, _SIGN, _CONTEXTUAL = range(5)
_LONGEST_PLAIN_WORD = 48

# Byte-level vocabularies map these bytes to themselves, and all others to characters starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    substitutes = count(0x100)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(substitutes))
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` JSON file. It is serialized with the tasks, so executors don't need the file."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a BPE tokenizer with truncation, padding and dropout disabled."""
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        if definition["model"]["type"] != "BPE":
            raise ValueError(f"{path} holds no BPE tokenizer")
        definition["truncation"] = definition["padding"] = definition["model"][
            "dropout"
        ] = None
        return cls(json.dumps(definition))

    def encoder(self) -> Encoder:
        """Return the encoder, which is cached per process and reused across tasks."""
        return _shared_encoder(self.definition)

    def tokens(self) -> list[str]:
        """Return the tokens indexed by id, with an empty string for each unused id."""
        by_id = {
            token_id: token
            for token, token_id in Tokenizer.from_str(self.definition)
            .get_vocab()
            .items()
        }
        return [by_id.get(token_id, "") for token_id in range(max(by_id) + 1)]

    def decoder_type(self) -> str | None:
        """Return the configured decoder type, if any."""
        return (json.loads(self.definition)["decoder"] or {}).get("type")


class Encoder:
    """Encodes texts one at a time with any BPE tokenizer, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self.specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def encode_one(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return pa.array(
            [self.encode_one(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )


class WordEncoder(Encoder):
    """Produces the same ids much faster for a word-level BPE, by vectorizing merges over a batch's distinct words.

    Long words, and words containing an apostrophe, a combining mark or the first character of a special token, fall
    back to the base encoder.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        model = json.loads(definition)["model"]
        self._merges = MergeTable(model)
        self._inner_ids, self._final_ids = (
            np.array(
                [model["vocab"][character + suffix] for character in byte_alphabet()]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._normalized = np.zeros(0x110000, "<u4")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        codepoints, offsets = code_points(words.vocabulary)
        for codepoint in np.unique(
            codepoints[self._kinds[codepoints] == _UNSEEN]
        ).tolist():
            self._kinds[codepoint], self._normalized[codepoint] = self._probe(
                chr(codepoint)
            )
        is_plain = (row_sums(self._kinds[codepoints] == _CONTEXTUAL, offsets) == 0) & (
            np.diff(offsets) <= _LONGEST_PLAIN_WORD
        )
        encoded = [
            self._encode_plain(words.vocabulary.filter(is_plain)),
            super().encode(words.vocabulary.filter(~is_plain)),
        ]
        ids, offsets = flatten_lists(pa.concat_arrays(encoded))
        word_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )[words.codes]
        lengths = np.diff(offsets)[word_indices]
        return list_array(
            ids.to_numpy()[concat_ranges(offsets[word_indices], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        codepoints, offsets = code_points(words)
        char_classes = self._kinds[codepoints]
        is_piece_start = np.append(
            (char_classes == _DIGIT) | (char_classes != np.roll(char_classes, 1)), True
        )
        is_piece_start[offsets] = True
        content = np.frombuffer(
            self._normalized[codepoints].tobytes().decode("utf-32-le").encode(),
            np.uint8,
        )
        char_offsets = np.append(np.flatnonzero(content & 0xC0 != 0x80), len(content))
        piece_offsets = char_offsets[is_piece_start]
        symbols = self._inner_ids[content]
        symbols[piece_offsets[1:] - 1] = self._final_ids[content[piece_offsets[1:] - 1]]
        merged = self._merges.apply(symbols, piece_offsets)
        return list_array(
            merged[merged >= 0].astype(np.int32),
            lengths_to_offsets(merged >= 0)[char_offsets[offsets]],
        )

    def _probe(self, character: str) -> tuple[int, int]:
        """Return a character's class and normalized code point.

        Queries the tokenizer because its Unicode tables may differ from Python's.
        """
        normalizer = self._tokenizer.normalizer
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        normalized = normalizer.normalize_str(character) if normalizer else character
        may_combine = (
            unicodedata.category(character) in ("Mn", "Mc", "Me", "Cn")
            or "\u1100" <= character <= "\u11ff"
        )
        is_token_prefix = any(
            token.startswith((character, normalized)) for token in ("'", *self.specials)
        )
        if (
            may_combine
            or is_token_prefix
            or len(normalized) != 1
            or not split(normalized)
        ):
            return _CONTEXTUAL, 0
        char_class = (
            _LETTER
            if len(split("a" + normalized)) == 1
            else _SIGN if len(split("!" + normalized)) == 1 else _DIGIT
        )
        return char_class, ord(normalized)


@lru_cache(maxsize=1)
def _shared_encoder(definition: str) -> Encoder:
    return (WordEncoder if _is_word_level(json.loads(definition)) else Encoder)(
        definition
    )


def _is_word_level(definition: dict) -> bool:
    normalizer = definition["normalizer"] or {"normalizers": []}
    model = definition["model"]
    suffixes = ("", model.get("end_of_word_suffix") or "")
    return (
        all(
            step in _WORD_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and (definition["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not (model.get("continuing_subword_prefix") or model.get("ignore_merges"))
        and all(
            character + suffix in model["vocab"]
            for character in byte_alphabet()
            for suffix in suffixes
        )
    )
