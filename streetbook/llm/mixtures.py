"""Detect the languages in a text and estimate their proportions (based on Lui, Lau and Baldwin, 2014).

Each word is modelled as drawn from one language according to the text's mixture proportions. Expectation-maximisation
(EM) first estimates the proportions over all languages. Languages are then selected greedily in descending order of
proportion, and each is added only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from streetbook.llm.arrays import lengths_to_offsets

# EM has converged once no proportion changes by more than this in one iteration.
_TOLERANCE = 2e-3


@dataclass(frozen=True)
class WordLikelihoods:
    """``likelihoods`` has a row per language and a column per word. Text ``i`` has ``counts[i]`` words (at least 1)."""

    likelihoods: np.ndarray
    counts: np.ndarray

    def of(self, mask: np.ndarray) -> WordLikelihoods:
        """Return the word likelihoods of the texts selected by a boolean mask."""
        if mask.all():
            return self
        return WordLikelihoods(
            self.likelihoods.compress(mask.repeat(self.counts), axis=1),
            self.counts[mask],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1], axis=-1)

    def joint(self, proportions: np.ndarray) -> np.ndarray:
        """Return the joint probability of each language and word, given one column of proportions per text."""
        return proportions.repeat(self.counts, axis=1) * self.likelihoods

    def log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each text under the given proportions."""
        return self.per_text(np.log(self.joint(proportions).sum(axis=0)))


def fit_proportions(words: WordLikelihoods, initial: np.ndarray) -> np.ndarray:
    """Run expectation-maximisation from ``initial`` until each text has converged. A proportion of 0 stays 0."""
    proportions = initial / initial.sum(axis=0)
    active_indices = np.arange(initial.shape[1])
    while len(active_indices):
        responsibilities = words.joint(proportions[:, active_indices])
        responsibilities /= responsibilities.sum(axis=0)
        updated = words.per_text(responsibilities) / words.counts
        unconverged = (
            np.abs(updated - proportions[:, active_indices]).max(axis=0) > _TOLERANCE
        )
        proportions[:, active_indices] = updated
        words = words.of(unconverged)
        active_indices = active_indices[unconverged]
    return proportions


def select_languages(words: WordLikelihoods, penalty_per_word: float) -> np.ndarray:
    """Select each text's languages and return their proportions, with 0 for unselected languages.

    The penalty for adding a language includes half the log of the word count, as in the Bayesian information criterion,
    plus ``penalty_per_word`` for each word, so that outlier words in a long text don't introduce a spurious language.
    """
    full_mixture = fit_proportions(
        words, np.ones((len(words.likelihoods), len(words.counts)), np.float32)
    )
    ranks = (-full_mixture).argsort(axis=0, kind="stable").argsort(axis=0)
    selected = (ranks == 0).astype(np.float32)
    current_loglik = words.log_likelihood(selected)
    max_loglik = words.log_likelihood(full_mixture)
    penalty = 1 + np.log(words.counts) / 2 + penalty_per_word * words.counts
    for rank in range(1, len(full_mixture)):
        if not (can_improve := max_loglik - current_loglik > penalty).any():
            break
        active_words = words.of(can_improve)
        candidate = fit_proportions(
            active_words,
            (full_mixture * ((selected > 0) | (ranks == rank)))[:, can_improve],
        )
        candidate_loglik = active_words.log_likelihood(candidate)
        accepted = candidate_loglik - current_loglik[can_improve] > penalty[can_improve]
        text_indices = np.flatnonzero(can_improve)[accepted]
        selected[:, text_indices], current_loglik[text_indices] = (
            candidate[:, accepted],
            candidate_loglik[accepted],
        )
    return selected


def top_language_confidence(
    words: WordLikelihoods, proportions: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each text's top language against the unselected languages."""
    logliks = words.per_text(np.log(words.likelihoods)).astype(float)
    top = logliks[proportions.argmax(axis=0), np.arange(logliks.shape[1])]
    return np.exp(
        top
        - np.logaddexp(
            top, np.logaddexp.reduce(np.where(proportions > 0, -np.inf, logliks))
        )
    )
