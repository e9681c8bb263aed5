"""A small sequence tagger in NumPy: two LSTMs over characters, one per direction, and a CRF over their tags.

All sequences of a batch have the same length. Sequences run along the first axis, so each step is one matrix
product for the whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reefcat.operators.common import ship_to_executors

ship_to_executors(__name__)

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _lstm(codes: np.ndarray, enter: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """The states after each step, and what :func:`_lstm_slopes` needs of each."""
    size = len(again)
    state = cell = np.zeros((codes.shape[1], size), enter.dtype)
    states, steps = np.empty((*codes.shape, size), enter.dtype), []
    for t, code in enumerate(codes):
        mixed = enter[code] + state @ again
        gates, fresh = _sigmoid(mixed[:, : 3 * size]), np.tanh(mixed[:, 3 * size :])
        let_in, keep, show = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        before, last = cell, state
        cell = keep * cell + let_in * fresh
        seen = np.tanh(cell)
        states[t] = state = show * seen
        steps.append((last, before, let_in, keep, show, fresh, seen))
    return states, steps


def _lstm_slopes(codes: np.ndarray, again: np.ndarray, steps: list[tuple], slopes: np.ndarray, n_codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Derivatives by ``enter`` and ``again``, given those by the states."""
    size = len(again)
    by_again, mixed = np.zeros_like(again), np.empty((*codes.shape, 4 * size), again.dtype)
    by_state = by_cell = np.zeros_like(slopes[0])
    for t in reversed(range(len(codes))):
        last, before, let_in, keep, show, fresh, seen = steps[t]
        by_state = by_state + slopes[t]
        by_cell = by_cell + by_state * show * (1 - seen**2)
        mixed[t] = np.concatenate(
            [by_cell * fresh * let_in * (1 - let_in), by_cell * before * keep * (1 - keep),
             by_state * seen * show * (1 - show), by_cell * let_in * (1 - fresh**2)], axis=1,
        )
        by_again += last.T @ mixed[t]
        by_state, by_cell = mixed[t] @ again.T, by_cell * keep
    chosen = (codes.reshape(-1, 1) == np.arange(n_codes)).astype(again.dtype)
    return chosen.T @ mixed.reshape(-1, 4 * size), by_again


@dataclass
class Tagger:
    """``weights`` of the two LSTMs (``ahead``, ``back``), of the tags' scores and of moves from tag to tag."""

    weights: Weights

    @classmethod
    def untrained(cls, n_codes: int, n_tags: int, size: int = 24, seed: int = 5, dtype: type = np.float32) -> Tagger:
        rng = np.random.default_rng(seed)
        shapes = {"out": (2 * size, n_tags), "bias": (n_tags,), "moves": (n_tags, n_tags)}
        for way in ("ahead", "back"):
            shapes |= {f"{way}_enter": (n_codes, 4 * size), f"{way}_again": (size, 4 * size)}
        weights = {name: rng.normal(0, 0.2, shape).astype(dtype) for name, shape in shapes.items()}
        for way in ("ahead", "back"):
            weights[f"{way}_enter"][:, size : 2 * size] += 1  # remember at first
        return cls(weights)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """The score of each tag for each character; ``codes`` is (characters, sequences)."""
        return self._forward(codes)[0]

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple], list[tuple]]:
        w = self.weights
        ahead, ahead_steps = _lstm(codes, w["ahead_enter"], w["ahead_again"])
        back, back_steps = _lstm(codes[::-1], w["back_enter"], w["back_again"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ w["out"] + w["bias"], states, ahead_steps, back_steps

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The sequence of tags with the highest total of scores and moves (Viterbi)."""
        total, came_from = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = total[:, :, None] + self.weights["moves"]
            came_from[t] = ways.argmax(axis=1)
            total = ways.max(axis=1) + scores[t]
        tags = np.empty(scores.shape[:2], np.int8)
        tags[-1] = total.argmax(axis=1)
        for t in reversed(range(1, len(scores))):
            tags[t - 1] = came_from[t][np.arange(scores.shape[1]), tags[t]]
        return tags

    def loss(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
        """Mean negative log-likelihood of ``tags``, and its derivatives by all weights."""
        w, (scores, states, ahead_steps, back_steps) = self.weights, self._forward(codes)
        moves, n = w["moves"], codes.shape[1]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, len(scores)):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in reversed(range(len(scores) - 1)):
            back[t] = _log_sum((back[t + 1] + scores[t + 1])[:, None, :] + moves, 2)
        total = _log_sum(ahead[-1], 1)
        true = np.take_along_axis(scores, tags[:, :, None], 2).sum() + moves[tags[:-1], tags[1:]].sum()
        by_scores = np.exp(ahead + back - total[:, None])
        by_scores -= tags[:, :, None] == np.arange(scores.shape[2])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + back)[1:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        by_states, size = by_scores @ w["out"].T, len(w["ahead_again"])
        slopes = {"out": np.tensordot(states, by_scores, ((0, 1), (0, 1))), "bias": by_scores.sum(axis=(0, 1)), "moves": pairs}
        n_codes = len(w["ahead_enter"])
        slopes["ahead_enter"], slopes["ahead_again"] = _lstm_slopes(codes, w["ahead_again"], ahead_steps, by_states[:, :, :size], n_codes)
        slopes["back_enter"], slopes["back_again"] = _lstm_slopes(codes[::-1], w["back_again"], back_steps, by_states[::-1, :, size:], n_codes)
        return float(total.sum() - true) / n, {name: s / n for name, s in slopes.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 600, batch: int = 16, rate: float = 0.02, seed: int = 5) -> None:
        """Learn from sequences (along the second axis) by Adam, with a rate that falls to nothing."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(v) for name, v in self.weights.items()}
        square = {name: np.zeros_like(v) for name, v in self.weights.items()}
        for step in range(1, steps + 1):
            drawn = rng.integers(0, codes.shape[1], batch)
            _, slopes = self.loss(codes[:, drawn], tags[:, drawn])
            norm = max(1.0, float(np.sqrt(sum((s**2).sum() for s in slopes.values()))) / 5)
            for name, slope in slopes.items():
                mean[name] += 0.1 * (slope / norm - mean[name])
                square[name] += 0.01 * ((slope / norm) ** 2 - square[name])
                size = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= (rate * (1 - step / (steps + 1)) / (1 - 0.9**step) * mean[name] / size).astype(slope.dtype)
