"""A bidirectional gated recurrent network that labels every byte, in numpy."""

from __future__ import annotations

import numpy as np

SEGMENT = 96  # bytes that the network reads from a fresh state in each direction
BATCH = 2048  # segments read at a time


def cut_segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of all texts in rows of ``SEGMENT``, the used length of each
    row, and the text it comes from."""
    lengths = np.array([len(t) for t in texts], np.int64)
    counts = -(-lengths // SEGMENT)
    owners = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    used = np.minimum(SEGMENT, lengths[owners] - number * SEGMENT)
    rows = np.zeros((len(owners), SEGMENT), np.uint8)
    rows[np.arange(SEGMENT) < used[:, None]] = np.frombuffer(b"".join(texts), np.uint8)
    return rows, used, owners


class Direction:
    """One gated recurrent layer; an input byte picks a row of ``table``.

    With s the logistic function, z = s(.), r = s(.), c = tanh(x + r * (h U)),
    and the new state is h + z * (c - h).
    """

    def __init__(self, rng: np.random.Generator, size: int):
        self.size = size
        self.table = rng.normal(0, 0.3, (256, 3 * size)).astype(np.float32)
        self.recurrent = rng.normal(0, 1 / np.sqrt(size), (size, 3 * size)).astype(np.float32)

    def run(self, rows: np.ndarray, used: np.ndarray | None, steps: range, keep: bool = False):
        """States after each step, (step, row, unit); with ``keep`` also what
        the backward pass needs.  Steps past a row's end leave its state."""
        n = self.size
        state = np.zeros((len(rows), n), np.float32)
        states = np.empty((SEGMENT, len(rows), n), np.float32)
        kept = []
        columns = np.ascontiguousarray(rows.T)
        for t in steps:
            inputs = np.take(self.table, columns[t], axis=0)
            inner = state @ self.recurrent
            gates = inputs[:, : 2 * n] + inner[:, : 2 * n]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            z, r = gates[:, :n], gates[:, n:]
            candidate = np.tanh(inputs[:, 2 * n :] + r * inner[:, 2 * n :])
            if used is not None:
                z = z * (used > t)[:, None]
            if keep:
                kept.append((t, state, z, r, candidate, inner[:, 2 * n :]))
            state = state + z * (candidate - state)
            states[t] = state
        return states, kept

    def learn(self, rows: np.ndarray, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Gradients of table and recurrent weights, back through all steps."""
        n = self.size
        table, recurrent = np.zeros_like(self.table), np.zeros_like(self.recurrent)
        carried = np.zeros((len(rows), n), np.float32)
        for t, before, z, r, candidate, inner in reversed(kept):
            slope = carried + slopes[t]
            at_candidate = slope * z * (1 - candidate**2)
            at_z = slope * (candidate - before) * z * (1 - z)
            at_r = at_candidate * inner * r * (1 - r)
            through = np.concatenate((at_z, at_r, at_candidate * r), axis=1)
            recurrent += before.T @ through
            np.add.at(table, rows[:, t], np.concatenate((at_z, at_r, at_candidate), axis=1))
            carried = slope * (1 - z) + through @ self.recurrent.T
        return [table, recurrent]


class ByteLabeller:
    """Reads a text in both directions and gives every byte a probability for
    each label; a text's probabilities are the means over its bytes."""

    def __init__(self, labels: list[str], size: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.forward, self.backward = Direction(rng, size), Direction(rng, size)
        self.output = rng.normal(0, 0.3, (2 * size, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.forward.table, self.forward.recurrent, self.backward.table, self.backward.recurrent, self.output, self.bias]

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probabilities of the labels for given states of both directions."""
        scores = states @ self.output + self.bias
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def gradients(self, rows: np.ndarray, wanted: np.ndarray) -> tuple[list[np.ndarray], float]:
        """Gradients for whole segments with one wanted label each, and the loss."""
        ahead, kept_ahead = self.forward.run(rows, None, range(SEGMENT), keep=True)
        back, kept_back = self.backward.run(rows, None, range(SEGMENT - 1, -1, -1), keep=True)
        states = np.concatenate((ahead, back), axis=2)
        found = self.label(states)
        here = np.arange(len(rows))
        loss = -np.log(found[:, here, wanted] + 1e-9).mean()
        found[:, here, wanted] -= 1
        found /= found.shape[0] * found.shape[1]
        slopes = found @ self.output.T
        n = self.forward.size
        output = np.einsum("tbs,tbl->sl", states, found)
        return [
            *self.forward.learn(rows, kept_ahead, slopes[:, :, :n]),
            *self.backward.learn(rows, kept_back, slopes[:, :, n:]),
            output,
            found.sum(axis=(0, 1)),
        ], float(loss)

    def train(self, texts: list[bytes], wanted: list[int], steps: int = 250, batch: int = 128, rate: float = 0.02, seed: int = 7) -> float:
        """Fit to labelled texts by backpropagation through time with Adam.

        Each step takes as many segments of every label.  Returns the last loss.
        """
        rng = np.random.default_rng(seed)
        rows, used, owners = cut_segments(texts)
        labels = np.asarray(wanted)[owners]
        whole = used == SEGMENT
        pools = [np.flatnonzero((labels == k) & whole) for k in range(len(self.labels))]
        pools = [p if len(p) else np.flatnonzero(labels == k) for k, p in enumerate(pools)]
        pools = [p for p in pools if len(p)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights()]
        loss = float("nan")
        for step in range(1, steps + 1 if pools else 1):
            picked = np.concatenate([rng.choice(p, -(-batch // len(pools))) for p in pools])
            slopes, loss = self.gradients(rows[picked], labels[picked])
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for weight, slope, (mean, square) in zip(self.weights(), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return loss

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean label probabilities of each text, over all of its bytes."""
        rows, used, owners = cut_segments(texts)
        totals = np.zeros((len(texts), len(self.labels)))
        for i in range(0, len(rows), BATCH):
            part, length = rows[i : i + BATCH], used[i : i + BATCH]
            ahead, _ = self.forward.run(part, length, range(SEGMENT))
            back, _ = self.backward.run(part, length, range(SEGMENT - 1, -1, -1))
            found = self.label(np.concatenate((ahead, back), axis=2))
            found *= (np.arange(SEGMENT)[:, None] < length)[:, :, None]
            np.add.at(totals, owners[i : i + BATCH], found.sum(axis=0))
        return totals / np.maximum(1, [[len(t)] for t in texts])
