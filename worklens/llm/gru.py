"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. A word enters as the embedding of the word itself, if it is in
the vocabulary, beside the mean embedding of its pairs of characters. The network gives
one logit for a window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 32
STRIDE = 16  # so any 17 words in a row are in one window
WORD_DIM, CHAR_DIM, HIDDEN = 16, 8, 8
CHAR_PAIRS = 2048
TRIMMED = ".,;:!?*#$%&|()[]{}<>\"'-_"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sum_rows(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """An array of ``size`` rows, each the sum of those ``rows`` that are ``at`` its place."""
    order = np.argsort(at, kind="stable")
    at, total = at[order], np.zeros((size, rows.shape[1]), rows.dtype)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)])
    if len(at):
        total[at[first]] = np.add.reduceat(rows[order], first, axis=0)
    return total


@dataclass
class Words:
    """The words of some texts: the distinct ones, and for each text its numbers."""

    distinct: pa.Array
    numbers: np.ndarray
    ends: np.ndarray

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """(windows, texts): overlapping windows of word numbers, -1 where a text is over,
        and the text of each. Together they hold every word. An empty text has one
        window with an empty word."""
        lengths = np.diff(self.ends)
        each = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1)
        texts = np.repeat(np.arange(len(lengths)), each)
        place = np.arange(len(texts)) - np.repeat(each.cumsum() - each, each)
        at = self.ends[texts][:, None] + place[:, None] * STRIDE + np.arange(WINDOW)
        inside = at < self.ends[texts + 1][:, None]
        if not len(self.numbers):
            return np.full(at.shape, -1), texts
        return np.where(inside, self.numbers[np.minimum(at, len(self.numbers) - 1)], -1), texts


def read_words(texts: pa.Array) -> Words:
    """Lower-case words without punctuation at their ends."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = pc.utf8_trim(split.flatten(), TRIMMED).dictionary_encode()
    ends = split.offsets.to_numpy().astype(np.int64)
    return Words(coded.dictionary, coded.indices.to_numpy().astype(np.int64), ends - ends[0])


def char_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all neighbouring bytes of the words, with a mark at each end, and where
    each word's codes begin."""
    marked = pc.binary_join_element_wise("\x02", words, "\x03", "").cast(pa.binary())
    offsets = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset:marked.offset + len(marked) + 1]
    octets = np.frombuffer(marked.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.int64)
    codes = (octets[:-1] * 31 + octets[1:] * 7) % CHAR_PAIRS
    return np.append(codes, 0), (offsets[:-1] - offsets[0]).astype(np.int64)


class Network:
    def __init__(self, vocabulary: pa.Array, seed: int = 1):
        r = np.random.default_rng(seed)
        small = lambda *shape: (r.standard_normal(shape) * 0.2).astype(np.float32)
        inputs = WORD_DIM + CHAR_DIM
        self.vocabulary = vocabulary
        self.p: dict[str, np.ndarray] = {
            "word": small(len(vocabulary) + 1, WORD_DIM) * 0.1, "char": small(CHAR_PAIRS, CHAR_DIM),
            "attend": small(2 * HIDDEN), "out": small(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for d in ("f", "b"):
            self.p |= {f"w{d}": small(inputs, 3 * HIDDEN), f"u{d}": small(HIDDEN, 3 * HIDDEN),
                       f"c{d}": np.zeros(3 * HIDDEN, np.float32)}

    def word_ids(self, words: pa.Array) -> np.ndarray:
        """Places in the vocabulary, from 1; other words are 0."""
        return pc.fill_null(pc.index_in(words, value_set=self.vocabulary), -1).to_numpy().astype(np.int64) + 1

    def features(self, words: pa.Array) -> np.ndarray:
        codes, starts = char_pairs(words)
        lengths = np.diff(np.append(starts, len(codes)))
        chars = np.add.reduceat(self.p["char"][codes], starts, axis=0) / lengths[:, None]
        return np.concatenate([self.p["word"][self.word_ids(words)], chars], axis=1).astype(np.float32)

    def _run(self, inputs: np.ndarray, windows: np.ndarray, d: str, tape: list | None = None) -> np.ndarray:
        """States (step, window, unit) in one direction; ``inputs`` are by word number,
        with a row of zeros at the end."""
        u, h = self.p[f"u{d}"], np.zeros((len(windows), HIDDEN), np.float32)
        states = np.empty((windows.shape[1], len(windows), HIDDEN), np.float32)
        steps = range(windows.shape[1]) if d == "f" else reversed(range(windows.shape[1]))
        for t in steps:
            words = windows[:, t]
            x, past = inputs[words], h @ u
            gates = sigmoid(x[:, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN:] + r * past[:, 2 * HIDDEN:])
            new = n + z * (h - n)
            there = (words >= 0)[:, None]
            if tape is not None:
                tape.append((t, h, z, r, n, past[:, 2 * HIDDEN:], there))
            h = np.where(there, new, h)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        strength = np.exp(np.clip(states @ self.p["attend"], -20, 20)) * (windows >= 0).T
        share = strength / np.maximum(strength.sum(0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return share, pooled, pooled @ self.p["out"] + self.p["bias"]

    def logits(self, features: np.ndarray, windows: np.ndarray) -> np.ndarray:
        inputs = {d: np.append(features @ self.p[f"w{d}"] + self.p[f"c{d}"],
                               np.zeros((1, 3 * HIDDEN), np.float32), axis=0) for d in "fb"}
        found = []
        for at in range(0, len(windows), 4096):
            part = windows[at:at + 4096]
            states = np.concatenate([self._run(inputs[d], part, d) for d in "fb"], axis=2)
            found.append(self._pool(states, part)[2])
        return np.concatenate(found) if found else np.zeros(0, np.float32)

    def gradients(self, words: pa.Array, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy of some windows, by back-propagation through time."""
        used, windows_used = np.unique(windows, return_inverse=True)
        shift = int(used[0] == -1)
        used, windows = used[shift:], windows_used.reshape(windows.shape) - shift
        words = words.take(pa.array(used))
        x = self.features(words)
        tapes: dict[str, list] = {"f": [], "b": []}
        inputs = {d: np.append(x @ self.p[f"w{d}"] + self.p[f"c{d}"], np.zeros((1, 3 * HIDDEN), np.float32), axis=0)
                  for d in "fb"}
        states = np.concatenate([self._run(inputs[d], windows, d, tapes[d]) for d in "fb"], axis=2)
        share, pooled, logit = self._pool(states, windows)
        g = {"bias": np.zeros(1, np.float32)}
        error = (sigmoid(logit) - labels) / len(labels)
        g["bias"][0], g["out"] = error.sum(), pooled.T @ error
        by_pooled = error[:, None] * self.p["out"]
        by_share = np.einsum("bh,tbh->tb", by_pooled, states)
        by_strength = share * (by_share - (share * by_share).sum(0))
        g["attend"] = np.einsum("tb,tbh->h", by_strength, states)
        by_states = share[:, :, None] * by_pooled + by_strength[:, :, None] * self.p["attend"]
        by_x = np.zeros_like(x)
        for i, d in enumerate("fb"):
            u, carried = self.p[f"u{d}"], np.zeros((len(windows), HIDDEN), np.float32)
            by_u = np.zeros_like(u)
            by_step = np.zeros((*states.shape[:2], 3 * HIDDEN), np.float32)
            for t, h, z, r, n, past, there in reversed(tapes[d]):
                total = carried + by_states[t][:, i * HIDDEN:(i + 1) * HIDDEN]
                new = total * there
                by_n = new * (1 - z) * (1 - n * n)
                by_gates = np.concatenate([new * (h - n) * z * (1 - z), by_n * past * r * (1 - r)], axis=1)
                by_past = np.concatenate([by_gates, by_n * r], axis=1)
                by_u += h.T @ by_past
                by_step[t] = np.concatenate([by_gates, by_n], axis=1)
                carried = total * ~there + new * z + by_past @ u.T
            there = windows.T >= 0
            by_input = sum_rows(windows.T[there], by_step[there], len(x))
            g[f"u{d}"], g[f"c{d}"], g[f"w{d}"] = by_u, by_input.sum(0), x.T @ by_input
            by_x += by_input @ self.p[f"w{d}"].T
        g["word"] = sum_rows(self.word_ids(words), by_x[:, :WORD_DIM], len(self.p["word"]))
        codes, starts = char_pairs(words)
        lengths = np.diff(np.append(starts, len(codes)))
        by_char = np.repeat(by_x[:, WORD_DIM:] / lengths[:, None], lengths, axis=0)
        g["char"] = sum_rows(codes, by_char, CHAR_PAIRS)
        return g


class Adam:
    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.p, self.rate, self.step = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.step), self.square[k] / (1 - 0.999**self.step)
            self.p[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
