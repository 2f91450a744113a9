"""A linear-chain conditional random field in numpy: training and Viterbi decoding in batches."""

from __future__ import annotations

import numpy as np

#: Padded tokens that one batch holds at most, unless one sequence alone is longer.
CELLS = 1 << 16


def _sum(x: np.ndarray, axis: int) -> np.ndarray:
    """The logarithm of the sum of exponentials."""
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class LinearChain:
    """Labels for sequences of tokens, each a list of feature names.

    Features that the training sequences lack have no weight.
    """

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.features: dict[str, int] = {}
        self.weights = np.zeros((1, len(labels)))  # row 0 stands for padding and unknown features
        self.moves = np.zeros((len(labels), len(labels)))

    def _indexed(self, sequences: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers [sequence, token, feature], padded with 0, and the lengths."""
        known = self.features.get
        steps = max(map(len, sequences))
        width = max(len(token) for s in sequences for token in s)
        out = np.zeros((len(sequences), steps, width), np.int32)
        for i, sequence in enumerate(sequences):
            for j, token in enumerate(sequence):
                out[i, j, : len(token)] = [known(f, 0) for f in token]
        return out, np.array([len(s) for s in sequences])

    def fit(self, sequences: list[list[list[str]]], tags: list[list[str]], rounds: int = 150, rate: float = 0.1, decay: float = 0.01):
        """Maximise the likelihood of ``tags`` less ``decay`` times the squared weights, by Adam on all sequences."""
        names = sorted({f for s in sequences for token in s for f in token})
        self.features = {f: i for i, f in enumerate(names, 1)}
        size = len(self.labels)
        at, lengths = self._indexed(sequences)
        n, steps, _ = at.shape
        inside = np.arange(steps) < lengths[:, None]
        want = np.zeros((n, steps), int)
        for i, row in enumerate(tags):
            want[i, : len(row)] = [self.labels.index(t) for t in row]
        hits = np.eye(size)[want] * inside[..., None]
        pairs = np.zeros((size, size))
        follows = inside[:, 1:]
        np.add.at(pairs, (want[:, :-1][follows], want[:, 1:][follows]), 1)
        params = np.zeros((len(names) + 1 + size, size))
        mean, square = np.zeros_like(params), np.zeros_like(params)
        for turn in range(1, rounds + 1):
            self.weights, self.moves = params[: -size], params[-size:]
            score = self.weights[at].sum(axis=2)
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, steps):
                step = _sum(ahead[:, t - 1, :, None] + self.moves, 1) + score[:, t]
                ahead[:, t] = np.where(inside[:, t, None], step, ahead[:, t - 1])
            for t in range(steps - 2, -1, -1):
                step = _sum(self.moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
                behind[:, t] = np.where(inside[:, t + 1, None], step, 0)
            total = _sum(ahead[:, -1], 1)
            share = np.exp(ahead + behind - total[:, None, None]) * inside[..., None]
            joint = ahead[:, :-1, :, None] + self.moves + (score + behind)[:, 1:, None, :] - total[:, None, None, None]
            grad = -2 * decay * params
            np.add.at(grad, at, (hits - share)[:, :, None, :])
            grad[-size:] += pairs - (np.exp(np.minimum(joint, 0)) * follows[..., None, None]).sum(axis=(0, 1))
            grad[0] = 0
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad**2 - square)
            params = params + rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
        self.weights, self.moves = params[: -size], params[-size:]
        return self

    def decode(self, sequences: list[list[list[str]]]) -> list[list[str]]:
        """The most likely labels of each sequence."""
        out: list[list[str]] = [[] for _ in sequences]
        order = sorted((i for i, s in enumerate(sequences) if s), key=lambda i: len(sequences[i]))
        while order:
            longest = len(sequences[order[-1]])
            batch = order[-max(1, CELLS // longest) :]
            del order[-len(batch) :]
            for i, path in zip(batch, self._viterbi([sequences[i] for i in batch])):
                out[i] = [self.labels[k] for k in path]
        return out

    def _viterbi(self, sequences: list[list[list[str]]]) -> list[list[int]]:
        at, lengths = self._indexed(sequences)
        score = self.weights[at].sum(axis=2)
        n, steps, size = score.shape
        best, back = score[:, 0], np.zeros((steps, n, size), np.int8)
        for t in range(1, steps):
            ways = best[:, :, None] + self.moves
            going = (t < lengths)[:, None]
            back[t] = np.where(going, ways.argmax(axis=1), np.arange(size))
            best = np.where(going, ways.max(axis=1) + score[:, t], best)
        path = np.zeros((n, steps), int)
        path[:, -1] = best.argmax(axis=1)
        for t in range(steps - 1, 0, -1):
            path[:, t - 1] = back[t, np.arange(n), path[:, t]]
        return [row[:k].tolist() for row, k in zip(path, lengths)]
