"""A gated recurrent network over word symbols, in numpy.

The output layer follows a Huffman code of the symbols. Its upper part is one choice between a few dozen
branches; below it, each node of the code is a choice between two. A symbol's probability is
the product of the choices that lead to it, so a rare one costs a few more choices, not a sum over
all symbols. Symbol 0 ends a text and stands before its first word.
"""

from __future__ import annotations

import numpy as np

END = 0

Weights = dict[str, np.ndarray]
Gradients = dict[str, tuple[np.ndarray, np.ndarray]]


class SymbolCode:
    """Huffman code of symbols that occur ``counts`` times, with its upper nodes joined into one choice of ``branches``.

    ``branch`` is each symbol's part of that choice and ``length`` the number of nodes below it.
    ``path`` holds these nodes from the symbol upwards, doubled, plus one on the second side.
    """

    def __init__(self, counts: np.ndarray, branches: int = 48) -> None:
        n = len(counts)
        order = np.argsort(counts, kind="stable")
        # One is added to all counts. Nodes 0 to n - 1 are the symbols, the others each join the two lightest that are left.
        mass, parent, side = (counts[order] + 1.0).tolist(), np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, np.int64)
        symbol, joined = 0, n
        for new in range(n, 2 * n - 1):
            pair = []
            for _ in range(2):
                if symbol < n and (joined == new or mass[symbol] <= mass[joined]):
                    pair.append(symbol)
                    symbol += 1
                else:
                    pair.append(joined)
                    joined += 1
            parent[pair], side[pair[1]] = new, 1
            mass.append(mass[pair[0]] + mass[pair[1]])
        # Later nodes are heavier: the last ones form the upper part.
        upper = max(2 * n - branches, n)
        tops = np.flatnonzero(parent[:upper] >= upper)
        weight = np.array(mass)
        self.shares = weight[tops] / weight[tops].sum()
        second = np.zeros(upper - n)
        below = np.flatnonzero((parent[:upper] < upper) & (side[:upper] == 1))
        second[parent[below] - n] = weight[below]
        self.odds = second / (weight[n:upper] - second)

        node, steps = np.arange(n), []
        while (inside := parent[node] < upper).any():
            steps.append(np.where(inside, 2 * (parent[node] - n) + side[node], -1))
            node = np.where(inside, parent[node], node)
        self.path = np.zeros((len(steps), n), np.int32)
        self.path[:, order] = np.array(steps).reshape(len(steps), n)
        self.length = (self.path >= 0).sum(axis=0).astype(np.int8)
        self.branch = np.zeros(n, np.int32)
        self.branch[order] = np.searchsorted(tops, node)

    def longest_first(self, symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """An order of ``symbols``, and the step at each depth of those that go so deep: the first ones in that order."""
        lengths = self.length.take(symbols)
        order = np.argsort(-lengths, kind="stable")
        deep = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        symbols = symbols[order]
        return order, [self.path[depth].take(symbols[:n]) for depth, n in enumerate(deep)]


def new_weights(code: SymbolCode, hidden: int, seed: int = 3) -> Weights:
    """Small random weights whose output starts at the frequencies of the symbols."""
    random = np.random.default_rng(seed)
    # The last weight of each choice stands for itself: states end in a constant 1 there.
    weights = {
        "input": random.normal(0, 0.3, (len(code.branch), 3 * hidden)),
        "state": random.normal(0, hidden**-0.5, (hidden, 3 * hidden)),
        "branch": np.vstack([np.zeros((hidden, len(code.shares))), np.log(code.shares)]),
        "node": np.hstack([np.zeros((len(code.odds), hidden)), np.log(code.odds)[:, None]]),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def advance(weights: Weights, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """Next state for one symbol of each text, and what the way back needs."""
    h = state.shape[1]
    given, carried = weights["input"].take(inputs, axis=0), state @ weights["state"]
    gates = _sigmoid(given[:, : 2 * h] + carried[:, : 2 * h])
    keep, reset = gates[:, :h], gates[:, h:]
    fresh = 2 * _sigmoid(2 * (given[:, 2 * h :] + reset * carried[:, 2 * h :])) - 1
    return fresh + keep * (state - fresh), keep, reset, fresh, carried[:, 2 * h :]


def _with_constant(states: list[np.ndarray]) -> np.ndarray:
    found = np.ones((sum(map(len, states)), states[0].shape[1] + 1), np.float32)
    np.concatenate(states, out=found[:, :-1])
    return found


def _exponents(logits: np.ndarray) -> np.ndarray:
    """Turn logits into shares of their row's sum, in place; the sums."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    return logits @ np.ones(logits.shape[1], np.float32)


def log_likelihood(weights: Weights, code: SymbolCode, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probability of each target after its state, which ends in a constant 1."""
    logits = states @ weights["branch"]
    logits -= logits.max(axis=1, keepdims=True)
    found = logits[np.arange(len(targets)), code.branch.take(targets)]
    found -= np.log(_exponents(logits))
    order, steps = code.longest_first(targets)
    states, below = states.take(order, axis=0), np.zeros(len(order), np.float32)
    for step in steps:
        logit = np.einsum("ij,ij->i", states[: len(step)], weights["node"].take(step >> 1, axis=0))
        logit *= 1 - 2 * (step & 1)
        below[: len(step)] -= np.maximum(logit, 0) + np.log(1 + np.exp(-np.abs(logit)))
    found[order] += below
    return found


def score_texts(weights: Weights, code: SymbolCode, texts: np.ndarray, bounds: np.ndarray, side_by_side: int = 2048) -> np.ndarray:
    """Log likelihood of every whole text: its symbols, each ending in :data:`END`.

    Texts of similar length advance together, ``side_by_side`` at a time.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    found = np.zeros(len(order))
    for first in range(0, len(order), side_by_side):
        own = order[first : first + side_by_side]
        found[own] = _score_together(weights, code, texts, bounds[own], lengths[own])
    return found


def _score_together(weights: Weights, code: SymbolCode, texts: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int = 8192) -> np.ndarray:
    """Log likelihood of texts, the longest first, in windows of about ``window`` symbols; the state is carried on."""
    state = np.zeros((len(starts), weights["state"].shape[0]), np.float32)
    inputs = np.full(len(starts), END)
    totals = np.zeros(len(starts))
    step, longest = 0, int(lengths.max(initial=0))
    # How many texts are longer than each number of steps.
    still = np.searchsorted(-lengths, -np.arange(longest), "left").tolist()
    while step < longest:
        states, targets, owners, size = [], [], [], 0
        while step < longest and size < window:
            going = still[step]
            state = advance(weights, inputs[:going], state[:going])[0]
            inputs = texts[starts[:going] + step]
            states.append(state)
            targets.append(inputs)
            owners.append(np.arange(going))
            size += going
            step += 1
        likelihood = log_likelihood(weights, code, _with_constant(states), np.concatenate(targets))
        totals += np.bincount(np.concatenate(owners), likelihood, len(totals))
    return totals


def sum_by_key(keys: np.ndarray, rows: np.ndarray, layers: int = 48) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and the sum of the rows of each.

    Most keys have few rows: the first rows of all keys are added at once, then the second ones, and so on.
    What is left of a key after ``layers`` rows is added by itself.
    """
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(firsts, len(keys)))
    largest = np.argsort(-sizes)
    firsts, sizes = firsts[largest], sizes[largest]
    larger = np.searchsorted(-sizes, -np.arange(layers + 1), "left")
    total = rows.take(order[firsts], axis=0)
    for layer in range(1, min(int(sizes[0]), layers)):
        own = firsts[: larger[layer]]
        total[: len(own)] += rows.take(order[own + layer], axis=0)
    for k in range(larger[layers]):
        total[k] += rows.take(order[firsts[k] + layers : firsts[k] + sizes[k]], axis=0).sum(axis=0)
    return keys[firsts], total


def _output_gradients(weights: Weights, code: SymbolCode, states: np.ndarray, targets: np.ndarray, scale: np.ndarray) -> tuple[Gradients, np.ndarray]:
    """Gradients of the choices that lead to the targets, and of the states before them."""
    wrong = states @ weights["branch"]
    wrong *= (scale / _exponents(wrong))[:, None]
    wrong[np.arange(len(targets)), code.branch.take(targets)] -= scale
    grown: Gradients = {"branch": (np.arange(states.shape[1]), states.T @ wrong)}
    back = wrong @ weights["branch"].T
    order, steps = code.longest_first(targets)
    if steps:
        states, scale, below = states.take(order, axis=0), scale[order], np.zeros_like(back)
        parts = []
        for step in steps:
            n = len(step)
            node = weights["node"].take(step >> 1, axis=0)
            miss = _sigmoid(np.einsum("ij,ij->i", states[:n], node))
            miss = ((miss - (step & 1).astype(np.float32)) * scale[:n])[:, None]
            parts.append(states[:n] * miss)
            node *= miss
            below[:n] += node
        back[order] += below
        grown["node"] = sum_by_key(np.concatenate(steps) >> 1, np.concatenate(parts))
    return grown, back[:, :-1]


def _gradients(weights: Weights, code: SymbolCode, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray, state: np.ndarray) -> tuple[Gradients, np.ndarray]:
    """Gradients of the mean loss over one window of steps x texts, and the state behind it.

    A state is cleared before each text; the gradient ends at the window's edge. Each gradient
    comes with the rows of its array that it belongs to: those of the symbols that occur.
    """
    steps, texts = inputs.shape
    h = state.shape[1]
    trace, states = [], []
    for t in range(steps):
        state = state * (inputs[t] != END)[:, None]
        after = advance(weights, inputs[t], state)
        trace.append((state, *after[1:]))
        state = after[0]
        states.append(state)
    scale = (counted.ravel() / max(counted.sum(), 1)).astype(np.float32)
    grown, back = _output_gradients(weights, code, _with_constant(states), targets.ravel(), scale)
    back = back.reshape(steps, texts, h)
    later, carrying = np.zeros((texts, h), np.float32), np.zeros_like(weights["state"])
    read = np.empty((steps, texts, 3 * h), np.float32)
    for t in reversed(range(steps)):
        before, keep, reset, fresh, carried = trace[t]
        later = later + back[t]
        d_fresh = later * (1 - keep) * (1 - fresh * fresh)
        read[t, :, :h] = later * (before - fresh) * keep * (1 - keep)
        read[t, :, h : 2 * h] = d_fresh * carried * reset * (1 - reset)
        read[t, :, 2 * h :] = d_fresh
        through = read[t].copy()
        through[:, 2 * h :] *= reset
        carrying += before.T @ through
        later = (later * keep + through @ weights["state"].T) * (inputs[t] != END)[:, None]
    grown |= {"state": (np.arange(h), carrying), "input": sum_by_key(inputs.ravel(), read.reshape(-1, 3 * h))}
    return grown, state


class Learner:
    """Weights that learn from streams of texts by truncated backpropagation with Adam steps."""

    def __init__(self, weights: Weights, code: SymbolCode, rate: float) -> None:
        self.weights = {name: array.copy() for name, array in weights.items()}
        self._mean = {name: np.zeros_like(array) for name, array in weights.items()}
        self._square = {name: np.zeros_like(array) for name, array in weights.items()}
        self._code, self._rate, self._turn = code, rate, 0

    def read(self, symbols: np.ndarray, window: int = 16) -> None:
        """One pass over a stream of whole texts, cut into rows that advance side by side."""
        texts = min(max(len(symbols) // 256, 64), 512)
        columns = max(-(-len(symbols) // texts), 1)
        padded = np.full(texts * columns, END, np.int32)
        padded[: len(symbols)] = symbols
        counted = np.arange(texts * columns) < len(symbols)
        # A row may begin inside a text: its first symbol is only read.
        counted[columns::columns] &= padded[columns - 1 : -1 : columns] == END
        targets, counted = padded.reshape(texts, columns).T, counted.reshape(texts, columns).T
        inputs = np.vstack([np.full((1, texts), END, np.int32), targets[:-1]])
        state = np.zeros((texts, self.weights["state"].shape[0]), np.float32)
        for begin in range(0, columns, window):
            part = slice(begin, begin + window)
            grown, state = _gradients(self.weights, self._code, inputs[part], targets[part], counted[part], state)
            self._step(grown)

    def _step(self, grown: Gradients) -> None:
        self._turn += 1
        norm = np.sqrt(sum(float(np.vdot(g, g)) for _, g in grown.values()))
        late, steady = 1 - 0.9**self._turn, 1 - 0.99**self._turn
        for name, (at, gradient) in grown.items():
            gradient *= np.float32(min(1.0, 1.0 / max(norm, 1e-9)))
            mean, square = self._mean[name].take(at, axis=0), self._square[name].take(at, axis=0)
            mean += np.float32(0.1) * (gradient - mean)
            square += np.float32(0.01) * (gradient * gradient - square)
            self._mean[name][at], self._square[name][at] = mean, square
            square *= np.float32(1 / steady)
            spread = np.sqrt(square, out=square)
            spread += np.float32(1e-6)
            mean *= np.float32(self._rate / late)
            mean /= spread
            self.weights[name][at] -= mean
