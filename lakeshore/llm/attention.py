"""A small causal self-attention model over symbols, trained and applied with NumPy.

The chance of a symbol after another is known from counts (`prior`). Attention over the symbols before
gives a vector h, and that chance is multiplied by 1 + h·u, where u belongs to the symbol, and scaled to
sum to one. Neither h nor u is ever negative, so the sum over all symbols needs only the prior's mean of
u, which is worked out once; scoring costs the same whatever the number of symbols.

Each part of h has attention of its own: a weighted mean of what the symbols so far say, by a symbol's
weight times a factor for every step back. Such a mean follows from that of the place before, so no two
places are ever compared, and time grows with the length of a text. Training reads windows; scoring takes
the sums on from window to window, so that a symbol is judged by its whole text so far.

Arrays have one row per part of h, then the place in a window, then the window."""

from __future__ import annotations

import numpy as np

WINDOW = 48
HIDDEN = 16
BATCH, LARGEST_BATCH = 32, 512  # windows per training step
STEPS = 400  # steps from which on training takes more windows at a time
SCORED = 512  # windows scored together
LIMIT = 10  # of logarithms, so that their exponentials can be multiplied

Weights = dict[str, np.ndarray]


def new_weights(symbols: int, seed: int = 3) -> Weights:
    rng = np.random.default_rng(seed)
    weights = {name: rng.normal(mean, 0.1, (HIDDEN, symbols)) for name, mean in (("key", 0), ("value", 0), ("own", -2), ("out", 0))}
    return {name: w.astype(np.float32) for name, w in (weights | {"fade": np.linspace(-1, 5, HIDDEN)}).items()}


def _tables(w: Weights, prior: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each symbol's weight above what it says times that weight, what it adds where it stands, u, and the mean u
    after it; last, the factor for a step back."""
    key, value, own, out = (np.minimum(w[name], LIMIT) for name in ("key", "value", "own", "out"))
    heavy, u = np.exp(key), np.exp(out)
    return np.concatenate([heavy, heavy * value]), own, u, u @ prior.T, np.tile(1 / (1 + np.exp(-w["fade"])), 2)[:, None]


def _sums_so_far(seen: np.ndarray, fade: np.ndarray) -> np.ndarray:
    for t in range(1, seen.shape[1]):
        seen[:, t] += fade * seen[:, t - 1]
    return seen


def _by_symbol(rows: np.ndarray, symbols: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(symbols, row, count) for row in rows.reshape(len(rows), -1)]).astype(rows.dtype)


def gradients(w: Weights, prior: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> tuple[float, Weights]:
    """Mean loss of windows and its gradients; a target below 0 doesn't count.

    No position is compared with all symbols: gradients are added up by symbol before they go back to the weights."""
    before, after = np.ascontiguousarray(inputs.T), np.ascontiguousarray(np.maximum(targets, 0).T)
    seen, own, u, mean, fade = _tables(w, prior)
    sums = _sums_so_far(seen.take(before, 1), fade)
    total, said = sums[:HIDDEN], sums[HIDDEN:] / sums[:HIDDEN]
    h = own.take(before, 1)
    h += said
    np.exp(h, out=h)
    chosen, usual = u.take(after, 1), mean.take(before, 1)
    factor, scale = (1 + np.einsum("htb,htb->tb", h, x) for x in (chosen, usual))
    share = (targets.T >= 0).astype(h.dtype)
    share /= share.sum()
    loss = float((share * np.log(scale / factor)).sum())

    dmean = h * (share / scale)
    h *= share / factor
    dh = np.multiply(dmean, usual, out=usual)
    chosen *= h
    dh -= chosen
    dsums = np.empty_like(sums)
    np.divide(dh, total, out=dsums[HIDDEN:])
    np.multiply(dsums[HIDDEN:], said, out=dsums[:HIDDEN])
    np.negative(dsums[:HIDDEN], out=dsums[:HIDDEN])
    for t in range(dsums.shape[1] - 2, -1, -1):
        dsums[:, t] += fade * dsums[:, t + 1]
    dfade = np.einsum("htb,htb->h", dsums[:, 1:], sums[:, :-1]).reshape(2, -1).sum(0)

    before, after, symbols = before.ravel(), after.ravel(), len(prior)
    dheavy, dsaid = np.split(_by_symbol(dsums, before, symbols), 2)
    found = {"key": dheavy * seen[:HIDDEN] + dsaid * seen[HIDDEN:], "value": dsaid * seen[:HIDDEN], "own": _by_symbol(dh, before, symbols),
             "out": (_by_symbol(dmean, before, symbols) @ prior - _by_symbol(h, after, symbols)) * u}
    factor = fade[:HIDDEN, 0]
    return loss, {name: d * (w[name] < LIMIT) for name, d in found.items()} | {"fade": dfade * factor * (1 - factor)}


def train(w: Weights, prior: np.ndarray, windows: np.ndarray, rate: float, seed: int = 5) -> Weights:
    """One pass over windows of WINDOW + 1 symbols (-1: none), by Adam with a falling rate."""
    w = {name: value.copy() for name, value in w.items()}
    first, second = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    order = np.random.default_rng(seed).permutation(len(windows))
    size = min(max(len(windows) // STEPS, BATCH), LARGEST_BATCH)
    steps = -(-len(windows) // size)
    for step in range(steps):
        part = windows[order[step * size:(step + 1) * size]].astype(np.int64)
        _, g = gradients(w, prior, np.maximum(part[:, :-1], 0), part[:, 1:])
        now = rate * min(1, (step + 1) / 30) * (1 - step / steps)
        for name, d in g.items():
            first[name] += 0.1 * (d - first[name])
            second[name] += 0.02 * (d * d - second[name])
            w[name] -= np.float32(now / (1 - 0.9 ** (step + 1))) * first[name] / (np.sqrt(second[name] / (1 - 0.98 ** (step + 1))) + np.float32(1e-8))
    return w


class Scorer:
    """Log-probabilities of symbols under trained weights.

    Whatever depends on one symbol alone is worked out once and looked up."""

    def __init__(self, w: Weights, prior: np.ndarray):
        self.prior = prior
        self.seen, self.own, self.out, self.mean, self.fade = _tables(w, prior)
        self.faded = (self.fade ** np.arange(1, WINDOW + 1, dtype=np.float32))[:, :, None]

    def _carried(self, ends: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Sums at the end of each window with those of the windows before it in its row.

        `ends` begins with the finished sums of the window before the first; `number` counts the windows
        before each in its row."""
        reach = np.minimum(np.append(0, number), np.arange(len(number) + 1))
        step, fade = 1, self.faded[:, -1]
        while step <= reach.max():
            ends[:, step:] += fade * ends[:, :-step] * (reach[step:] >= step)
            step, fade = 2 * step, fade * fade
        return ends

    def score(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each symbol but the first of each row.

        Row i is `symbols[offsets[i]:offsets[i + 1]]`; the value for a row's first symbol is 0."""
        found = np.zeros(len(symbols))
        counts = -(-np.maximum(np.diff(offsets) - 1, 0) // WINDOW)
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        start = np.repeat(offsets[:-1], counts) + number * WINDOW
        stop = np.repeat(offsets[1:] - 1, counts)
        last = np.zeros((2 * HIDDEN, 1), np.float32)
        for i in range(0, len(start), SCORED):
            part = slice(i, i + SCORED)
            place = start[part] + np.arange(WINDOW)[:, None]
            before, after = (symbols[np.minimum(place + k, len(symbols) - 1)] for k in (0, 1))
            sums = _sums_so_far(self.seen.take(before, 1), self.fade)
            ends = self._carried(np.hstack([last, sums[:, -1]]), number[part])
            sums += self.faded * (ends[:, :-1] * (number[part] > 0))[:, None]
            last = ends[:, -1:]
            h = self.own.take(before, 1)
            h += sums[HIDDEN:] / sums[:HIDDEN]
            np.exp(h, out=h)
            factor, scale = (1 + np.einsum("htb,htb->tb", h, x) for x in (self.out.take(after, 1), self.mean.take(before, 1)))
            counted = place < stop[part]
            found[place[counted] + 1] = np.log(self.prior[before, after] * factor / scale)[counted]
        return found
