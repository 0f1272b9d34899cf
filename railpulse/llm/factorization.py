"""Factorisation machine over hashed terms, trained with numpy.

A row is a set of term numbers. Its score is a bias, one weight per term and the
inner product of two short vectors for every pair of terms. The sum over pairs
is taken in linear time: half of the squared sum of the vectors less the sum of
their squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Each term counts by its row's number of terms to this negative power.
DAMPING = 0.25


def _totals(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum of the values of each row, column by column."""
    return np.stack([np.bincount(rows, v, n_rows) for v in values.T], axis=1)


@dataclass
class FactorizationMachine:
    """``places`` maps each term number to its row in ``weights`` and ``factors``, or to -1 if it has none."""

    bias: float
    places: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray, terms: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability of label 1 for each row; a term repeated in a row counts once."""
        places = self.places[terms]
        known = places >= 0
        size = max(len(self.weights), 1)
        keys = np.unique(rows[known] * size + places[known])
        return self.of_places(keys // size, keys % size, n_rows)

    def of_places(self, rows: np.ndarray, places: np.ndarray, n_rows: int) -> np.ndarray:
        scale = np.maximum(np.bincount(rows, minlength=n_rows), 1.0) ** -DAMPING
        vectors = self.factors[places]
        pairs = (_totals(rows, vectors, n_rows) ** 2 - _totals(rows, vectors**2, n_rows)).sum(axis=1) / 2
        margins = self.bias + np.bincount(rows, self.weights[places], n_rows) * scale + pairs * scale**2
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _telling(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, n_terms: int, evidence: float) -> np.ndarray:
    """Terms whose share of label 1 lies ``evidence`` standard deviations or more from the share of all rows."""
    share = labels.mean()
    count = np.bincount(terms, minlength=n_terms)
    with_label = np.bincount(terms, labels[rows], n_terms)
    spread = np.sqrt(np.maximum(count * share * (1 - share), 1))
    return np.flatnonzero(np.abs(with_label - count * share) >= evidence * spread)


def _telling_pairs(
    rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, n_terms: int, evidence: float, candidates: int
) -> np.ndarray:
    """Terms of pairs whose rows have another share of label 1 than the two terms apart explain.

    All pairs are tried of the ``candidates`` terms that most rows of the rarer label have.
    """
    rare = labels if labels.mean() <= 0.5 else 1 - labels
    share = float(rare.mean())
    often = np.bincount(terms[(rare > 0)[rows]], minlength=n_terms)
    chosen = np.sort(np.argsort(-often, kind="stable")[:candidates])
    chosen = chosen[often[chosen] > 0]
    places = np.full(n_terms, -1, np.int32)
    places[chosen] = np.arange(len(chosen))
    together, with_label = (np.zeros((len(chosen), len(chosen)), np.float32) for _ in range(2))
    for first in range(0, len(labels), 1024):
        some = slice(*np.searchsorted(rows, [first, first + 1024]))
        own = places[terms[some]]
        held = np.zeros((1024, len(chosen)), np.float32)
        held[rows[some][own >= 0] - first, own[own >= 0]] = 1
        together += held.T @ held
        marked = held[np.flatnonzero(rare[first : first + 1024])]
        with_label += marked.T @ marked
    excess = np.diag(with_label) / np.maximum(np.diag(together), 1) - share
    surprise = np.abs(with_label - together * (share + excess[:, None] + excess))
    found = surprise >= evidence * np.sqrt(np.maximum(together * share * (1 - share), 1))
    np.fill_diagonal(found, False)
    return chosen[found.any(axis=1)]


def fit(
    rows: np.ndarray,
    terms: np.ndarray,
    labels: np.ndarray,
    n_terms: int,
    rank: int = 4,
    evidence: float = 5.0,
    pair_evidence: float = 12.0,
    pair_candidates: int = 2048,
    epochs: int = 6,
    rate: float = 0.3,
    batch: int = 64,
    seed: int = 1,
) -> FactorizationMachine:
    """Fit log-loss by stochastic gradient descent with a step size per term (Adagrad).

    ``rows`` ascend, and no row repeats a term. Only terms with evidence, alone or
    in a pair, get a weight: the many rare words of long texts would otherwise
    drown the telling ones. There are far more pairs than terms, so they need more.
    """
    random = np.random.default_rng(seed)
    labels = labels.astype(float)
    chosen = np.union1d(
        _telling(rows, terms, labels, n_terms, evidence),
        _telling_pairs(rows, terms, labels, n_terms, pair_evidence, pair_candidates),
    )
    places = np.full(n_terms, -1, np.int32)
    places[chosen] = np.arange(len(chosen))
    known = places[terms] >= 0
    rows, own_places = rows[known], places[terms[known]]
    bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorizationMachine(
        float(np.log(share / (1 - share))), places, np.zeros(len(chosen)), random.normal(0, 0.01, (len(chosen), rank))
    )
    past_w, past_v, past_b = np.full(len(chosen), 1e-8), np.full((len(chosen), rank), 1e-8), 1e-8
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for some in np.split(order, range(batch, len(order), batch)):
            n = np.diff(bounds)[some]
            row = np.repeat(np.arange(len(some)), n)
            place = own_places[np.arange(n.sum()) + np.repeat(bounds[some] - np.cumsum(n) + n, n)]
            scale = np.maximum(n, 1.0) ** -DAMPING
            error = model.of_places(row, place, len(some)) - labels[some]
            vectors = model.factors[place]
            others = _totals(row, vectors, len(some))[row] - vectors
            step_w = np.bincount(place, (error * scale)[row], len(chosen))
            step_v = _totals(place, (error * scale**2)[row, None] * others, len(chosen))
            past_w += step_w**2
            past_v += step_v**2
            past_b += error.sum() ** 2
            model.weights -= rate * step_w / np.sqrt(past_w)
            model.factors -= rate * 0.1 * step_v / np.sqrt(past_v)
            model.bias -= rate * error.sum() / np.sqrt(past_b)
    return model
