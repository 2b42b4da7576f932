"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of word vectors and gives each window one probability.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class BiGRU:
    """Parameters by name; `size` is the width of the state of each direction."""

    def __init__(self, inputs: int, size: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.size = size
        shapes = {"att": (2 * size, size), "pick": (size,), "out": (2 * size,), "bias": (1,)}
        for d in "fb":
            shapes |= {f"in_{d}": (inputs, 3 * size), f"off_{d}": (3 * size,), f"rec_{d}": (size, 3 * size)}
        self.p = {k: (draw.standard_normal(s) * (s[0] ** -0.5 if len(s) > 1 else 0.1)).astype(np.float32)
                  for k, s in shapes.items()}

    def project(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each word vector adds to the gates of both directions."""
        return tuple(words @ self.p[f"in_{d}"] + self.p[f"off_{d}"] for d in "fb")

    def _run(self, gates: np.ndarray, mask: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """States after each step; gates and mask have the step first."""
        s, rec = self.size, self.p[f"rec_{d}"]
        steps = range(len(gates)) if d == "f" else range(len(gates) - 1, -1, -1)
        h = np.zeros((gates.shape[1], s), np.float32)
        states = np.empty((len(gates), gates.shape[1], s), np.float32)
        for t in steps:
            back = h @ rec
            zr = _sigmoid(gates[t, :, :2 * s] + back[:, :2 * s])
            z, r = zr[:, :s], zr[:, s:]
            n = np.tanh(gates[t, :, 2 * s:] + r * back[:, 2 * s:])
            if keep is not None:
                keep.append((t, h, z, r, n, back[:, 2 * s:]))
            h = np.where(mask[t, :, None], n + z * (h - n), h)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple:
        look = np.tanh(states @ self.p["att"])
        e = np.where(mask, look @ self.p["pick"], -1e9)
        e = np.exp(e - e.max(0))
        share = e / e.sum(0)
        pooled = (share[..., None] * states).sum(0)
        return look, share, pooled, pooled @ self.p["out"] + self.p["bias"]

    def score(self, forward: np.ndarray, backward: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The probability of each window, from its words' gates (step, window, gate)."""
        states = np.concatenate([self._run(forward, mask, "f", None), self._run(backward, mask, "b", None)], 2)
        return _sigmoid(self._pool(states, mask)[3])

    def gradient(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss; x has (step, window, input)."""
        s, p, kept = self.size, self.p, {"f": [], "b": []}
        gates = dict(zip("fb", self.project(x)))
        states = np.concatenate([self._run(gates[d], mask, d, kept[d]) for d in "fb"], 2)
        look, share, pooled, logit = self._pool(states, mask)
        up = (_sigmoid(logit) - y) / len(y)
        g = {"out": pooled.T @ up, "bias": up.sum(keepdims=True)}
        to_pooled = up[:, None] * p["out"]
        to_states = share[..., None] * to_pooled
        to_share = (states * to_pooled).sum(2)
        to_e = share * (to_share - (share * to_share).sum(0))
        g["pick"] = np.einsum("tb,tbk->k", to_e, look)
        to_look = to_e[..., None] * p["pick"] * (1 - look ** 2)
        g["att"] = np.einsum("tbi,tbk->ik", states, to_look)
        to_states = to_states + to_look @ p["att"].T
        for i, d in enumerate("fb"):
            rec, g_rec = p[f"rec_{d}"], np.zeros_like(p[f"rec_{d}"])
            to_gates = np.zeros_like(gates[d])
            carry = np.zeros((x.shape[1], s), np.float32)
            for t, h, z, r, n, back in reversed(kept[d]):
                total = carry + to_states[t, :, i * s:(i + 1) * s]
                on = mask[t, :, None]
                dh = np.where(on, total, 0)
                dn = dh * (1 - z) * (1 - n ** 2)
                dz = dh * (h - n) * z * (1 - z)
                dr = dn * back * r * (1 - r)
                to_gates[t] = np.concatenate([dz, dr, dn], 1)
                to_back = np.concatenate([dz, dr, dn * r], 1)
                g_rec += h.T @ to_back
                carry = np.where(on, dh * z, total) + to_back @ rec.T
            g[f"rec_{d}"] = g_rec
            g[f"in_{d}"] = np.einsum("tbi,tbk->ik", x, to_gates)
            g[f"off_{d}"] = to_gates.sum((0, 1))
        return g

    def fit(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, steps: int = 500, batch: int = 256,
            rate: float = 0.01, seed: int = 11) -> "BiGRU":
        """Adam over random batches of windows, a third of each positive however few there
        are; x has (step, window, input)."""
        draw = np.random.default_rng(seed)
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v = {k: np.zeros_like(w) for k, w in self.p.items()}
        positive, negative = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
        for step in range(1, steps + 1):
            rows = np.concatenate([draw.choice(positive, batch // 3), draw.choice(negative, batch - batch // 3)])
            now = rate * (1 - step / (steps + 1))
            for k, g in self.gradient(x[:, rows], mask[:, rows], y[rows]).items():
                m[k] += 0.1 * (g - m[k])
                v[k] += 0.001 * (g * g - v[k])
                self.p[k] -= (now * (m[k] / (1 - 0.9 ** step))
                              / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-7)).astype(np.float32)
        return self
