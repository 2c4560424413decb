"""The recurrent network on small made-up symbols."""

from __future__ import annotations

import numpy as np
import pytest

from bazaar.llm import recurrent
from bazaar.llm.recurrent import SymbolCode, new_weights, score_texts, sum_by_key


@pytest.mark.parametrize("symbols", [2, 5, 60, 700])
def test_shares_of_all_symbols_add_up_to_one(symbols):
    """First by their counts, then after any state."""
    random = np.random.default_rng(symbols)
    counts = random.integers(0, 1000, symbols)
    code = SymbolCode(counts, branches=8)
    weights = new_weights(code, 6)
    after = np.ones((symbols, 7), np.float32)
    shares = np.exp(recurrent.log_likelihood(weights, code, after, np.arange(symbols)))
    assert np.allclose(shares, (counts + 1) / (counts + 1).sum(), rtol=1e-4)
    weights = {name: random.normal(0, 1, array.shape).astype(np.float32) for name, array in weights.items()}
    after[:, :6] = random.normal(size=6)
    assert np.exp(recurrent.log_likelihood(weights, code, after, np.arange(symbols))).sum() == pytest.approx(1, rel=1e-4)


def test_choices_grow_slowly_with_the_words():
    """A hundred times as many words cost a few more choices a word, not ten times as many."""
    costs = []
    for symbols in (400, 40_000):
        counts = 1e6 / np.arange(1, symbols + 1)
        code = SymbolCode(counts)
        costs.append(len(code.shares) + code.length @ counts / counts.sum())
    assert costs[1] < costs[0] + 7 < 64


def test_gradients_are_slopes_of_the_loss():
    random = np.random.default_rng(2)
    code = SymbolCode(random.integers(1, 50, 30), branches=6)
    weights = {name: random.normal(0, 0.5, array.shape).astype(np.float32) for name, array in new_weights(code, 4).items()}
    # One text a column, ended only by its last symbol.
    targets = np.vstack([random.integers(1, 30, (7, 5)), np.zeros((1, 5), int)])
    inputs = np.vstack([np.zeros((1, 5), int), targets[:-1]])
    texts, bounds = targets.T.ravel(), np.arange(6) * 8
    grown, _ = recurrent._gradients(weights, code, inputs, targets, np.ones(targets.shape, bool), np.zeros((5, 4), np.float32))
    for name, (rows, gradient) in grown.items():
        direction = np.zeros_like(weights[name])
        direction[rows] = gradient / np.linalg.norm(gradient)
        losses = [-score_texts(weights | {name: weights[name] + step * direction}, code, texts, bounds).sum() / 40 for step in (np.float32(0.01), np.float32(-0.01))]
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(np.linalg.norm(gradient), rel=0.02), name


@pytest.mark.parametrize("layers", [1, 3, 100])
def test_sums_by_key(layers):
    random = np.random.default_rng(layers)
    keys, rows = random.geometric(0.2, 300), random.normal(size=(300, 3))
    found, sums = sum_by_key(keys, rows, layers)
    assert sorted(found) == sorted(set(keys))
    assert all(np.allclose(total, rows[keys == key].sum(axis=0)) for key, total in zip(found, sums))
