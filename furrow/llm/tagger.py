"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Windows of characters go in, one tag per character comes out. All windows of a
call advance together, one character a step.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 24
CHARACTERS = 129  # ASCII, and one for all others


def character_codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.minimum(codes, CHARACTERS - 1).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """Weights by name: ``in``, ``back`` (recurrent) and ``bias`` for each direction (f, b), ``out``, ``out_bias``,
    and ``moves`` between tags."""

    def __init__(self, tags: int, seed: int = 0):
        rng, h = np.random.default_rng(seed), HIDDEN
        self.w = {"out": rng.normal(0, 0.2, (2 * h, tags)), "out_bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for way in "fb":
            self.w[f"in_{way}"] = rng.normal(0, 0.3, (CHARACTERS, 4 * h))
            self.w[f"back_{way}"] = rng.normal(0, 1 / np.sqrt(h), (h, 4 * h))
            self.w[f"bias_{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], h)  # input, forget, output gates, candidate
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def _run(self, codes: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """Hidden states of one direction, time first."""
        h, (n, steps) = HIDDEN, codes.shape
        state, cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
        out = np.empty((steps, n, h), np.float32)
        table = self.w[f"in_{way}"] + self.w[f"bias_{way}"]
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            x = table[codes[:, t]] + state @ self.w[f"back_{way}"]
            gates, new = _sigmoid(x[:, : 3 * h]), np.tanh(x[:, 3 * h :])
            before, last = state, cell
            cell = gates[:, h : 2 * h] * cell + gates[:, :h] * new
            squashed = np.tanh(cell)
            state = gates[:, 2 * h :] * squashed
            out[t] = state
            if trace is not None:
                trace.append((t, before, last, gates, new, squashed))
        return out

    def emissions(self, codes: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """Score of each tag for each character: (steps, windows, tags)."""
        states = [self._run(codes, way, None if traces is None else traces.setdefault(way, [])) for way in "fb"]
        states = np.concatenate(states, axis=2)
        if traces is not None:
            traces["states"] = states
        return states @ self.w["out"] + self.w["out_bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores, moves = self.emissions(codes), self.w["moves"]
        best, came = scores[0], []
        for row in scores[1:]:
            through = best[:, :, None] + moves
            came.append(through.argmax(axis=1))
            best = through.max(axis=1) + row
        tags = np.empty(codes.shape, np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(came) - 1, -1, -1):
            tags[:, t] = came[t][np.arange(len(tags)), tags[:, t + 1]]
        return tags

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tag sequences, and its gradients."""
        traces: dict = {}
        scores, moves = self.emissions(codes, traces).astype(np.float64), self.w["moves"].astype(np.float64)
        steps, n, k = scores.shape
        log_sum = lambda x, axis: np.log(np.exp(x - (m := x.max(axis=axis, keepdims=True))).sum(axis=axis)) + m.squeeze(axis)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - total[:, None])
        pairs = ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        d_moves = np.exp(pairs).sum(axis=(0, 1))
        at = (np.arange(steps)[:, None], np.arange(n), tags.T)
        gold = scores[at].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
        d_scores[at] -= 1
        np.subtract.at(d_moves, (tags[:, :-1], tags[:, 1:]), 1)

        d = {k: np.zeros_like(v) for k, v in self.w.items()}
        d_scores = (d_scores / n).astype(np.float32)
        d["moves"] = (d_moves / n).astype(np.float32)
        states = traces["states"]
        d["out"] = np.einsum("tnh,tnk->hk", states, d_scores, optimize=True)
        d["out_bias"] = d_scores.sum(axis=(0, 1))
        d_states, h = d_scores @ self.w["out"].T, HIDDEN
        for way, part in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            d_state, d_cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
            read = np.empty((steps, n, 4 * h), np.float32)
            for t, before, last, gates, new, squashed in reversed(traces[way]):
                d_state = d_state + d_states[t][:, part]
                i, f, o = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
                d_cell = d_cell + d_state * o * (1 - squashed**2)
                d_gates = np.concatenate([d_cell * new, d_cell * last, d_state * squashed], axis=1) * gates * (1 - gates)
                x = np.concatenate([d_gates, d_cell * i * (1 - new**2)], axis=1)
                read[t] = x
                d[f"back_{way}"] += before.T @ x
                d[f"bias_{way}"] += x.sum(axis=0)
                d_state, d_cell = x @ self.w[f"back_{way}"].T, d_cell * f
            order = np.argsort(codes.T.ravel(), kind="stable")
            found, first = np.unique(codes.T.ravel()[order], return_index=True)
            d[f"in_{way}"][found] = np.add.reduceat(read.reshape(-1, 4 * h)[order], first)
        return float(total.sum() - gold) / n, d

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int, batch: int = 32, rate: float = 0.01) -> float:
        """Adam on batches in a fixed random order; returns the last batches' mean loss."""
        rng, losses = np.random.default_rng(1), []
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), batch)
            loss, d = self.gradients(codes[rows], tags[rows])
            losses.append(loss)
            size = np.sqrt(sum(float((g * g).sum()) for g in d.values()))
            for k, g in d.items():
                g = g * min(1.0, 5 / (size + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                now = rate * (1 - step / (steps + 1))
                self.w[k] -= now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return float(np.mean(losses[-20:]))
