"""A hidden Markov model over symbols, trained by expected counts that can be added up."""

from __future__ import annotations

import numpy as np

# Symbols per window; windows are processed side by side.
WINDOW = 64


def windows(symbols: np.ndarray, blank: int) -> np.ndarray:
    """A sequence cut into rows of ``WINDOW`` symbols, the last one filled up with ``blank``."""
    rows = np.full(-(-len(symbols) // WINDOW) * WINDOW, blank, np.int64)
    rows[:len(symbols)] = symbols
    return rows.reshape(-1, WINDOW)


class HiddenMarkov:
    """``start``, ``move`` (state to state) and ``emit`` (a row for each symbol) hold probabilities.

    ``start`` is the distribution before the first symbol. One more row of ``emit`` stands
    for the blank that fills windows up; it has probability one everywhere, so blanks at
    the end of a sequence do not change its likelihood.
    """

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move = start, move
        self.emit = np.vstack([emit, np.ones(len(start))])

    @classmethod
    def initial(cls, share: np.ndarray, states: int, stay: float = 0.9) -> HiddenMarkov:
        """States that tend to last and emit symbols by their overall ``share``, each with noise of its own."""
        noise = np.random.default_rng(3).gamma(1.0, size=(len(share), states)) + 0.1
        emit = share[:, None] * noise
        move = np.full((states, states), (1 - stay) / max(states - 1, 1)) + np.eye(states) * stay
        return cls(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    @property
    def blank(self) -> int:
        return len(self.emit) - 1

    def expected_counts(self, rows: np.ndarray, borders: list[np.ndarray] | None = None) -> np.ndarray:
        """Baum-Welch counts of starts, moves and emissions over windows, then their log-likelihood, as one vector.

        Each window is a sequence of its own, or with ``borders`` a part of a longer one.
        """
        states, (n, width) = len(self.start), rows.shape
        symbols = np.ascontiguousarray(rows.T)
        emit = np.ascontiguousarray(self.emit[symbols].transpose(0, 2, 1))
        ahead, scale = np.empty((width + 1, states, n)), np.empty((width, n))
        before, after, opens = borders or (np.tile(self.start, (n, 1)), np.ones((n, states)), np.ones(n))
        ahead[0] = before.T
        for t in range(width):
            step = (self.move.T @ ahead[t]) * emit[t]
            scale[t] = step.sum(0)
            np.divide(step, scale[t], out=ahead[t + 1])
        moves, emitted = np.zeros((states, states)), np.zeros_like(self.emit)
        back = after.T / (ahead[width] * after.T).sum(0)
        held, filled = np.empty((states, width, n)), symbols != self.blank
        for t in range(width - 1, -1, -1):
            np.multiply(ahead[t + 1], back, out=held[:, t])
            reached = emit[t] * back / scale[t]
            moves += ahead[t] @ (reached * filled[t]).T
            back = self.move @ reached
        for k in range(states):
            emitted[:, k] = np.bincount(symbols.ravel(), held[k].ravel(), len(self.emit))
        return np.concatenate([(ahead[0] * back) @ opens, (moves * self.move).ravel(), emitted[:-1].ravel(),
                               [np.log(scale).sum()]])

    def updated(self, counts: np.ndarray, share: np.ndarray, prior: float = 50.0) -> HiddenMarkov:
        """The model that fits expected counts best, with ``prior`` symbols of the overall ``share`` in each state."""
        states = len(self.start)
        start, moves = counts[:states] + 1, counts[states:states + states ** 2].reshape(states, states) + 1
        emit = counts[states + states ** 2:-1].reshape(-1, states) + prior * share[:, None]
        return HiddenMarkov(start / start.sum(), moves / moves.sum(1, keepdims=True), emit / emit.sum(0))

    def products(self, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For every window of the sequences, the product of its symbols' matrices, scaled, and the log of the scale."""
        states = len(self.start)
        rows = np.concatenate([windows(s, self.blank) for s in sequences])
        product = np.tile(np.eye(states), (len(rows), 1, 1))
        log_scale = np.zeros(len(rows))
        for t in range(WINDOW):
            product = (product.reshape(-1, states) @ self.move).reshape(-1, states, states)
            product *= self.emit[rows[:, t]][:, None, :]
            if t % 8 == 7:
                size = product.max((1, 2))
                product /= size[:, None, None]
                log_scale += np.log(size)
        return product, log_scale

    def borders(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """How the windows of the sequences hang together, one row for each window.

        The distribution of states before the window, the likelihood of all that follows it
        by state (up to a factor), and 1 for the first window of a sequence, 0 for others.
        """
        count = np.array([-(-len(s) // WINDOW) for s in sequences])
        product, first = self.products(sequences)[0], np.cumsum(count) - count
        before, after = np.tile(self.start, (len(product), 1)), np.ones((len(product), len(self.start)))
        for k in range(1, count.max(initial=0)):
            at = first[count > k] + k
            step = np.einsum("ni,nij->nj", before[at - 1], product[at - 1])
            before[at] = step / step.sum(1, keepdims=True)
            at = (first + count)[count > k] - k
            step = np.einsum("nij,nj->ni", product[at], after[at])
            after[at - 1] = step / step.sum(1, keepdims=True)
        opens = np.zeros(len(product))
        opens[first[count > 0]] = 1
        return [before, after, opens]

    def log_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of the exact probability of every sequence, by the scaled forward recursion.

        The recursion is a product of matrices, one for each symbol. Windows multiply
        theirs side by side, and each sequence then runs through its windows in order.
        """
        out = np.zeros(len(sequences))
        count = np.array([-(-len(s) // WINDOW) for s in sequences], np.int64)
        if not count.any():
            return out
        product, log_scale = self.products(sequences)
        first = np.cumsum(count) - count
        state = np.tile(self.start, (len(sequences), 1))
        for k in range(count.max()):
            alive = np.flatnonzero(count > k)
            at = first[alive] + k
            step = np.einsum("ni,nij->nj", state[alive], product[at])
            size = step.sum(1)
            state[alive] = step / size[:, None]
            out[alive] += np.log(size) + log_scale[at]
        return out
