"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words and gives one logit for each. A word's input is the vector of the word itself
plus the vectors of its runs of four bytes, both found by hashing, so words never seen in
training still show their parts.
"""

from __future__ import annotations

import numpy as np

from lakeshift.llm.words import IS_SPACE, Texts

WORD_ROWS, GRAM_ROWS = 1 << 13, 1 << 13
INPUTS, HIDDEN = 8, 8
WINDOW, STRIDE = 40, 32
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[IS_SPACE] = 32
# Share of the weights that a training step takes away, for each unit of its rate. This and small first
# word vectors keep the network from learning a small sample by heart.
DECAY = 4.0
# Words whose inputs are worked out at a time, and windows that run side by side.
_WORDS_AT_ONCE, _WINDOWS_AT_ONCE = 1 << 14, 512


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the value rows that belong to each of ``size`` table rows."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1).astype(np.float32)


class Inputs:
    """Rows of the two input tables for each word of a batch, and the windows over its texts."""

    def __init__(self, texts: Texts):
        words = texts.words(fold_case=True)
        self.words = (words.hashes >> np.uint64(40)).astype(np.int64) % WORD_ROWS
        self.starts, self.ends = words.starts, words.ends
        data = np.full(len(texts.data) + 3, 32, np.uint32)
        data[1:-2] = _FOLDED[texts.data]
        grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
        grams *= np.uint32(2654435761)
        grams >>= np.uint32(19)
        self.grams = grams.astype(np.uint16)  # the longest array by far, one number for each byte
        counts = np.diff(words.first)
        # Windows begin every STRIDE words; the last one is cut short by the end of the text.
        per_text = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1) * (counts > 0)
        self.text_of = np.repeat(np.arange(len(counts)), per_text)
        order = np.arange(len(self.text_of)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        self.window_starts = words.first[:-1][self.text_of] + order * STRIDE
        self.window_sizes = np.minimum(WINDOW, words.first[1:][self.text_of] - self.window_starts)


class WindowNetwork:
    """The weights, scoring and training."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)

        def normal(scale, *shape):
            return (random.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {
            "word": normal(0.03, WORD_ROWS, INPUTS),
            "gram": normal(0.03, GRAM_ROWS, INPUTS),
            "input": normal(0.4, 2, INPUTS, 3 * HIDDEN),
            "state": normal(0.3, 2, HIDDEN, 3 * HIDDEN),
            "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "attention": normal(0.1, 2 * HIDDEN),
            "output": normal(0.3, 2 * HIDDEN),
            "offset": np.zeros(1, np.float32),
        }
        self._moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self._steps = 0

    def _word_vectors(self, inputs: Inputs, words: np.ndarray | slice) -> np.ndarray:
        """Input vectors of a run of neighbouring words."""
        starts, ends = inputs.starts[words], inputs.ends[words]
        if not len(starts):
            return np.zeros((0, INPUTS), np.float32)
        low, high = starts[0], ends[-1]
        rows = self.weights["gram"][inputs.grams[low : high + 1]]
        edges = np.stack([starts - low, ends - low], axis=1).ravel()
        return self.weights["word"][inputs.words[words]] + np.add.reduceat(rows, edges, axis=0)[::2] / 2

    def _run(self, gates: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States (step, direction, window, hidden) for gate inputs (step, direction, window, 3 * hidden)."""
        steps, _, count, _ = gates.shape
        states = np.zeros((steps + 1, 2, count, HIDDEN), np.float32)
        kept, recurrent = [], self.weights["state"]
        for t in range(steps):
            carried = states[t] @ recurrent
            both = _sigmoid(gates[t, :, :, : 2 * HIDDEN] + carried[:, :, : 2 * HIDDEN])
            update, reset = both[:, :, :HIDDEN], both[:, :, HIDDEN:]
            new = np.tanh(gates[t, :, :, 2 * HIDDEN :] + reset * carried[:, :, 2 * HIDDEN :])
            states[t + 1] = new + update * (states[t] - new)
            if keep:
                kept.append((update, reset, new, carried[:, :, 2 * HIDDEN :]))
        return states, kept

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Attention over the words of each window: logit, joined states, shares, pooled state."""
        joined = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=2)
        attention = np.where(mask, joined @ self.weights["attention"], -30)
        shares = np.exp(attention - attention.max(axis=0))
        shares /= shares.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", shares, joined)
        return pooled @ self.weights["output"] + self.weights["offset"], joined, shares, pooled

    @staticmethod
    def _layout(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers (step, window), and which are words of the window; -1 is padding."""
        steps = np.arange(WINDOW)[:, None]
        mask = steps < sizes
        return np.where(mask, starts + steps, -1), mask

    def logits(self, inputs: Inputs) -> np.ndarray:
        """One logit for each window of the batch."""
        out = np.empty(len(inputs.window_starts), np.float32)
        at = 0
        while at < len(out):
            low = inputs.window_starts[at]
            upto = int(np.searchsorted(inputs.window_starts, low + _WORDS_AT_ONCE - WINDOW, "right"))
            high = inputs.window_starts[upto - 1] + inputs.window_sizes[upto - 1]
            vectors = self._word_vectors(inputs, slice(low, high))
            gates = vectors @ self.weights["input"] + self.weights["bias"]
            gates = np.concatenate([gates, np.broadcast_to(self.weights["bias"], (2, 1, 3 * HIDDEN))], axis=1)
            for a in range(at, upto, _WINDOWS_AT_ONCE):
                b = min(a + _WINDOWS_AT_ONCE, upto)
                index, mask = self._layout(inputs.window_starts[a:b] - low, inputs.window_sizes[a:b])
                steps = np.empty((WINDOW, 2, b - a, 3 * HIDDEN), np.float32)
                for t in range(WINDOW):
                    np.take(gates[0], index[t], axis=0, out=steps[t, 0], mode="wrap")
                    np.take(gates[1], index[t], axis=0, out=steps[WINDOW - 1 - t, 1], mode="wrap")
                out[a:b] = self._pool(self._run(steps)[0], mask)[0]
            at = upto
        return out

    def fit_batch(self, inputs: Inputs, windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of Adam on the logistic loss of the given windows."""
        w = self.weights
        index, mask = self._layout(inputs.window_starts[windows], inputs.window_sizes[windows])
        words = index[mask]
        lengths = inputs.ends[words] + 1 - inputs.starts[words]
        # Four-byte runs of every word, and the word each belongs to.
        upto = np.cumsum(lengths)
        grams = inputs.grams[np.arange(upto[-1]) + np.repeat(inputs.starts[words] - (upto - lengths), lengths)]
        vectors = np.zeros((*mask.shape, INPUTS), np.float32)
        vectors[mask] = w["word"][inputs.words[words]] + np.add.reduceat(w["gram"][grams], upto - lengths, axis=0) / 2
        directed = np.stack([vectors, vectors[::-1]], axis=1)
        gates = directed @ w["input"] + w["bias"]
        states, kept = self._run(gates, keep=True)
        logits, joined, shares, pooled = self._pool(states, mask)

        slope = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        to_pooled = slope[:, None] * w["output"]
        to_shares = np.einsum("bh,tbh->tb", to_pooled, joined)
        to_attention = shares * (to_shares - (shares * to_shares).sum(axis=0)) * mask
        to_joined = shares[:, :, None] * to_pooled + to_attention[:, :, None] * w["attention"]
        slopes = {
            "output": pooled.T @ slope,
            "offset": slope.sum(keepdims=True),
            "attention": np.einsum("tb,tbh->h", to_attention, joined),
            "state": np.zeros_like(w["state"]),
        }
        outer = np.stack([to_joined[:, :, :HIDDEN], to_joined[::-1, :, HIDDEN:]], axis=1)
        to_gates = np.empty_like(gates)
        to_state = np.zeros_like(states[0])
        for t in range(WINDOW - 1, -1, -1):
            update, reset, new, carried = kept[t]
            to_state = to_state + outer[t]
            to_new = to_state * (1 - update) * (1 - new * new)
            to_update = to_state * (states[t] - new) * update * (1 - update)
            to_reset = to_new * carried * reset * (1 - reset)
            to_gates[t] = np.concatenate([to_update, to_reset, to_new], axis=2)
            to_carried = np.concatenate([to_update, to_reset, to_new * reset], axis=2)
            slopes["state"] += states[t].transpose(0, 2, 1) @ to_carried
            to_state = to_state * update + to_carried @ w["state"].transpose(0, 2, 1)
        slopes["bias"] = to_gates.sum(axis=(0, 2))[:, None, :]
        slopes["input"] = np.einsum("tdbi,tdbg->dig", directed, to_gates, optimize=True)
        to_vectors = to_gates @ w["input"].transpose(0, 2, 1)
        to_words = (to_vectors[:, 0] + to_vectors[::-1, 1])[mask]
        slopes["word"] = _summed(inputs.words[words], to_words, WORD_ROWS)
        slopes["gram"] = _summed(grams, np.repeat(to_words / 2, lengths, axis=0), GRAM_ROWS)
        self._step(slopes, rate)

    def _step(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        self._steps += 1
        for name, slope in slopes.items():
            mean, square = self._moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            scale = rate / (1 - 0.9**self._steps)
            self.weights[name] *= 1 - rate * DECAY
            self.weights[name] -= scale * mean / (np.sqrt(square / (1 - 0.99**self._steps)) + 1e-6)

    def without_training_state(self) -> "WindowNetwork":
        self._moments = {}
        return self
