"""A lightweight prose-versus-junk classifier that uses document-level statistics rather than topic or language."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streetbook.llm.arrays import flatten_bytes, offsets_to_row_indices, row_sums
from streetbook.llm.words import split_words

# Character classes whose relative frequencies in a text are used as features.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "|/\\",
    "#*$%&<>=~^_{}[]@",
    "\n",
)
_KIND_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_KINDS, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SHORT_WORD_BYTES = 3
_REPEAT_DISTANCES = (1, 2)
FEATURE_COUNT = len(_CHARACTER_KINDS) + len(_REPEAT_DISTANCES) + 4


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature row per text: character class, short word and repeated word ratios, and log-scaled lengths."""
    content, byte_offsets = flatten_bytes(texts)
    positions = np.flatnonzero(_KIND_OF_BYTE[content])
    rows = byte_offsets.searchsorted(positions, "right") - 1
    flat_indices = rows + (_KIND_OF_BYTE[content[positions]] - np.int64(1)) * len(texts)
    class_counts = np.bincount(
        flat_indices, minlength=len(_CHARACTER_KINDS) * len(texts)
    ).reshape(-1, len(texts))

    words = split_words(texts)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    word_keys = offsets_to_row_indices(words.offsets) << 32 | words.codes
    sorted_keys = np.sort(word_keys)
    masks = [
        lengths <= _SHORT_WORD_BYTES,
        _repeat_mask(sorted_keys, 1),
        *(_repeat_mask(word_keys, distance) for distance in _REPEAT_DISTANCES),
    ]
    word_counts = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            *(class_counts / np.maximum(np.diff(byte_offsets), 1)),
            *(row_sums(mask, words.offsets) / word_counts for mask in masks),
            np.log1p(row_sums(lengths, words.offsets) / word_counts),
            np.log1p(words.counts),
        ]
    )


def _repeat_mask(values: np.ndarray, distance: int) -> np.ndarray:
    is_repeat = np.zeros(len(values), bool)
    is_repeat[distance:] = values[distance:] == values[:-distance]
    return is_repeat


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression model. ``base_rate`` is the smoothed fraction of positive training labels."""

    weights: tuple[float, ...]
    intercept: float
    base_rate: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
    ) -> TextClassifier:
        """Fit by Newton's method with step halving until the loss converges. With no rows, the model predicts 0.5."""
        if not len(labels):
            return cls((0.0,) * features.shape[1], 0.0, 0.5)
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 1e-2)
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return (
                np.logaddexp(0, logits) - labels * logits
            ).sum() + ridge * weights @ weights / 2

        weights, improvement = np.zeros(design.shape[1]), np.inf
        while improvement > 1e-9:
            probabilities = (1 + np.tanh(design @ weights / 2)) / 2
            hessian = design.T * (
                probabilities * (1 - probabilities)
            ) @ design + ridge * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design.T @ (labels - probabilities) - ridge * weights
            )
            while (improvement := loss(weights) - loss(weights + step)) < 0:
                step /= 2
            weights += step
        coefs = weights[:-1] / scale
        return cls(
            tuple(coefs.tolist()),
            float(weights[-1] - coefs @ mean),
            (labels.sum() + 1) / (len(labels) + 2),
        )

    def log_odds(self, features_col: str) -> str:
        """Return a SQL expression for the log-odds that a text is high quality, given its feature array column."""
        return " + ".join(
            [
                f"{self.intercept}D",
                *(f"{w}D * {features_col}[{i}]" for i, w in enumerate(self.weights)),
            ]
        )
