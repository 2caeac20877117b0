"""A small causal self-attention model over subword ids, in numpy.

Each position attends to itself and to the tokens before it, back to the start
of the previous block. Attention output and the current token choose weights
for a fixed number of token distributions, whose weighted sum predicts the next
token. All of the model is learnt from all texts, by sums that do not depend on their
order or grouping: counts of which tokens come before and after each token shape the
distributions and the attention, and expectation maximisation then fits each token's
distributions and the weights it favours. Probabilities sum to one over the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

BLOCK = 16
KEY, VALUE, MIXTURE = 8, 7, 32
UNLIKE = 0.5  # how much attention prefers tokens that tell something else than the current one
_CAUSAL = np.tri(BLOCK, 2 * BLOCK, BLOCK, dtype=np.float32)


def lay_out(tokens: np.ndarray, first: np.ndarray, pad: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each text on whole blocks, after a block of padding that ends its context.

    Text ``i`` is ``tokens[first[i]:first[i + 1]]``. Returns the input of every
    position, a start mark and then the tokens, and the position that
    predicts each token.
    """
    n = np.diff(first)
    begin = np.cumsum((1 + -(-n // BLOCK)) * BLOCK)
    total = int(begin[-1]) if len(n) else 0
    begin = begin - -(-n // BLOCK) * BLOCK
    at = np.repeat(begin - first[:-1], n) + np.arange(len(tokens))
    inputs = np.full(total + 1, pad, np.int32)
    inputs[at + 1] = tokens
    # a text that fills its blocks would leave its last token in the next text's padding
    inputs[begin[1:] - BLOCK] = pad
    inputs[begin[n > 0]] = start
    return inputs[:total], at


@dataclass
class Attention:
    """Model tables by token id: queries, keys with values, mixture weights and distributions."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray  # the last column is one, so that sums also give the total weight
    direct: np.ndarray
    position: np.ndarray
    out: np.ndarray
    spread: np.ndarray

    def _choices(self, inputs: np.ndarray, blocks: int = 128) -> Iterator[tuple[slice, np.ndarray]]:
        """How much weight every distribution has at each position, a run of positions at a time.

        Windows of two blocks overlap by one: the first is context only, and each position is
        worked out once, in the second.
        """
        windows = len(inputs) // BLOCK - 1
        for low in range(0, windows, blocks):
            high = min(low + blocks, windows)
            part = slice((low + 1) * BLOCK, (high + 1) * BLOCK)
            seen = inputs[low * BLOCK:part.stop]
            weight = np.matmul(self.query.take(inputs[part], 0).reshape(-1, BLOCK, KEY),
                               _overlapping(self.key.take(seen, 0).T.copy(), 1))
            weight += self.position
            np.exp(weight, out=weight)
            mixed = np.matmul(weight, _overlapping(self.value.take(seen, 0), 0)).reshape(-1, VALUE + 1)
            mixed = mixed[:, :VALUE] / (mixed[:, VALUE:] + np.float32(1e-20))
            choice = mixed @ self.out
            choice += self.direct.take(inputs[part], 0)
            np.exp(choice, out=choice)
            _normalise(choice)
            yield part, choice

    def log_probability(self, inputs: np.ndarray, at: np.ndarray, tokens: np.ndarray,
                        openers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each token, and of any of the ``openers`` in its place.

        Both are given the text before the token. ``openers`` marks token ids.
        """
        opening = self.spread[openers].sum(0)
        target = np.zeros(len(inputs), np.int32)
        target[at] = tokens
        result = np.empty((2, len(inputs)), np.float32)
        for part, choice in self._choices(inputs):
            result[0, part] = np.einsum("ij,ij->i", choice, self.spread.take(target[part], 0))
            result[1, part] = choice @ opening
        token, opener = np.log(result[:, at])
        return token, opener

    def expect(self, inputs: np.ndarray, at: np.ndarray, tokens: np.ndarray, sums: np.ndarray) -> None:
        """Add to ``sums`` what ``fitted`` needs to know about some texts.

        Three tables of a row per token id: how much of each token every distribution accounts for, the
        same by the token before it, and how much weight each distribution was given there.
        """
        target = np.full(len(inputs), -1, np.int32)
        target[at] = tokens
        for part, choice in self._choices(inputs):
            real = np.flatnonzero(target[part] >= 0)
            wanted, own, choice = target[part][real], inputs[part][real], choice.take(real, 0)
            share = self.spread.take(wanted, 0)
            share *= choice
            _normalise(share)
            for table, by, amount in zip(sums, (wanted, own, own), (share, share, choice)):
                ids, rows = _add_rows(by, amount)
                table[ids] += rows

    def fitted(self, sums: np.ndarray) -> Attention:
        """The model with token distributions and favoured weights fitted to the ``expect`` of all texts."""
        shares, given, chosen = sums
        direct = self.direct + np.log((given + 1) / (chosen + 1))
        return replace(self, spread=_distributions(shares[:len(self.spread)]), direct=direct.astype(np.float32))


def _distributions(shares: np.ndarray) -> np.ndarray:
    """Token distributions from how much of each token they account for, smoothed by the tokens' frequency."""
    common = shares.sum(1, keepdims=True) + np.float32(0.1)
    spread = (shares + 20 * common / common.sum()).astype(np.float32)
    return spread / spread.sum(0)


def _normalise(rows: np.ndarray) -> None:
    """Make every row add up to one."""
    rows *= 1 / (rows @ np.ones((rows.shape[1], 1), rows.dtype))


def _overlapping(table: np.ndarray, axis: int) -> np.ndarray:
    """View of a table as windows of two blocks along ``axis``, one block apart."""
    shape = list(table.shape)
    windows, shape[axis] = shape[axis] // BLOCK - 1, 2 * BLOCK
    return np.lib.stride_tricks.as_strided(
        table, (windows, *shape), (BLOCK * table.strides[axis], *table.strides), writeable=False)


def _add_rows(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids, and the sum of the rows (of an even number of floats) of each."""
    if not len(ids):
        return ids, rows
    order = np.argsort(ids.astype(np.min_scalar_type(ids.max())), kind="stable")  # short integers sort faster
    ids = ids[order]
    begin = np.flatnonzero(np.diff(ids, prepend=-1))
    # two floats add up as one complex number, which takes half the time
    pairs = rows.take(order, 0).view(np.complex64)
    return ids[begin], np.add.reduceat(pairs, begin, axis=0).view(np.float32)


def _before(inputs: np.ndarray, at: np.ndarray, tokens: np.ndarray, sums: np.ndarray) -> None:
    """Count for each token which tokens come before it, in 64 buckets over two tables."""
    bucket = (inputs[at].astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(26)
    np.add.at(sums, (bucket // MIXTURE, tokens, bucket % MIXTURE), np.float32(1))


def _after(group: np.ndarray, inputs: np.ndarray, at: np.ndarray, tokens: np.ndarray, sums: np.ndarray) -> None:
    """Count for each token the groups of the tokens right after it, and of those a little later."""
    wanted = group[tokens]
    for table, distances in zip(sums, ((0,), (1, 2, 4, 8))):
        for distance in distances:  # the padding before each text is longer
            np.add.at(table.reshape(-1), inputs[at - distance] * MIXTURE + wanted, np.float32(1))


def _shares(before: np.ndarray, rounds: int = 60, seed: int = 7) -> np.ndarray:
    """How much of each token every distribution accounts for, if tokens alike come after the same tokens.

    Expectation maximisation on the counts of ``_before``.
    """
    counts, rng = np.hstack(list(before)), np.random.default_rng(seed)
    spread = (counts.sum(1, keepdims=True) + 0.1) * np.exp(rng.normal(0, 1, (len(counts), MIXTURE)))
    spread = (spread / spread.sum(0)).astype(np.float32)
    choice = np.exp(rng.normal(0, 0.5, (counts.shape[1], MIXTURE))).astype(np.float32) / MIXTURE
    for _ in range(rounds):
        ratio = counts / (spread @ choice.T + np.float32(1e-12))
        shares, choice = spread * (ratio @ choice), choice * (ratio.T @ spread) + np.float32(1e-9)
        spread = shares + np.float32(1e-9)
        spread /= spread.sum(0)
        choice /= choice.sum(1, keepdims=True)
    return shares


def _first_model(shares: np.ndarray, after: np.ndarray) -> Attention:
    """A model from the ``_shares`` of the tokens and the counts of ``_after``.

    A token's value is how it shifts the groups that come later, in the directions that matter most over all
    texts. Its key favours tokens that shift them much; its query looks for tokens that
    shift them another way than itself.
    """
    right, later = after[0], after.sum(0)
    usual = lambda counts: (counts.sum(0) + 1) / (counts.sum() + MIXTURE)
    direct = np.log((right + 5 * usual(right)) / (right.sum(1, keepdims=True) + 5))
    seen = (later + 50 * usual(later)) / (later.sum(1, keepdims=True) + 50)
    shift = np.clip(np.log(seen / usual(later)), -3, 3)
    main = np.linalg.eigh((shift.T * later.sum(1)) @ shift)[1][:, -VALUE:]
    value = shift @ main
    strength = 0.5 * np.log((seen * shift).sum(1, keepdims=True).clip(0) + 1e-3)
    course = value / (np.linalg.norm(value, axis=1, keepdims=True) + 1)
    query = np.hstack([np.ones_like(strength), UNLIKE * course])
    key = np.hstack([strength, -course])
    value = np.hstack([value, np.ones_like(strength)])
    value[-1] = 0  # padding carries no weight
    distance = np.arange(BLOCK, 2 * BLOCK)[:, None] - np.arange(2 * BLOCK)
    tables = query, key, value, direct, np.where(_CAUSAL > 0, -0.1 * distance, -1e9), 4 * main.T
    return Attention(*(table.astype(np.float32) for table in tables), _distributions(shares))


def learn(vocabulary: int, total: Callable[[Callable[..., None], int], np.ndarray], epochs: int = 1) -> Attention:
    """Fit a model to texts that are only seen through sums over all of them.

    ``total(add, n)`` calls ``add(inputs, at, tokens, sums)`` for all texts, laid out as in ``lay_out`` in any number
    of runs, and returns the total ``sums``: ``n`` tables with a row per token id. Ids ``vocabulary`` and
    above it mark start and padding.
    """
    shares = _shares(total(_before, 2)[:, :vocabulary])
    model = _first_model(shares, total(partial(_after, shares.argmax(1)), 2))
    for _ in range(epochs):
        model = model.fitted(total(model.expect, 3))
    return model


def train(tokens: np.ndarray, first: np.ndarray, vocabulary: int, epochs: int = 1, batch: int = 1024) -> Attention:
    """``learn`` from texts in memory, given as in ``lay_out``, ``batch`` texts at a time."""
    def total(add: Callable[..., None], n: int) -> np.ndarray:
        sums = np.zeros((n, vocabulary + 2, MIXTURE), np.float32)
        for low in range(0, len(first) - 1, batch):
            bounds = first[low:low + batch + 1]
            part = tokens[bounds[0]:bounds[-1]]
            add(*lay_out(part, bounds - bounds[0], vocabulary + 1, vocabulary), part, sums)
        return sums
    return learn(vocabulary, total, epochs)
