"""A small causal self-attention language model in numpy.

The model reads and predicts ids. Three forks lead to an id: the context decides between
branches, between the groups of a branch and between the ids of a group, so the probabilities of
all ids sum to one. Untrained forks give each id its share of the corpus.

A text is scored in windows of ``CONTEXT`` ids that overlap by half: the first half is context
only and the second half is scored, so every id is scored once and sees at least half a
window before it.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np

CONTEXT, STEP = 32, 16
WIDTH = 16
TRAINED, SCORED = 512, 512  # windows worked on together
#: Ways out of the last fork, and out of the one before it.
BUSY, GROUPS = 64, 16
START, PAD = -2, -1  # the last rows of the embedding
_LATER = np.triu(np.full((STEP, CONTEXT), -1e9, np.float32), STEP + 1)
_HIGHEST = 60  # far beyond the log odds that training reaches; keeps sums finite


def layout(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the ids that are read, the ids to predict at each scored position
    (-1 behind a text's end), and the text that each window belongs to."""
    sizes = np.array([len(text) for text in texts], np.int64)
    blocks = -(-sizes // STEP)
    ends = np.cumsum(blocks)
    asked = np.full((int(blocks.sum()) + 1) * STEP, -1, np.int32)
    begins = (ends - blocks) * STEP
    spread = np.arange(int(sizes.sum())) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
    asked[spread] = np.concatenate(texts)
    read = np.full(len(asked), PAD, np.int32)
    read[spread[:-1] + 1] = asked[spread[:-1]]
    behind = begins + sizes  # where a full last block runs over into the next text
    read[behind[behind < len(read)]] = PAD
    read[begins] = START
    later = read[:-STEP].reshape(-1, STEP)
    before = np.concatenate([np.full((1, STEP), PAD, np.int32), later[:-1]])
    before[ends - blocks] = PAD
    return np.concatenate([before, later], axis=1), asked[:-STEP].reshape(-1, STEP), np.repeat(np.arange(len(texts)), blocks)


def _summed(rows: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the slopes that belong to the same row."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    fresh = np.r_[True, ordered[1:] != ordered[:-1]]
    place = np.empty(len(rows), np.int64)
    place[order] = np.cumsum(fresh) - 1
    cells = (place[:, None] * slopes.shape[1] + np.arange(slopes.shape[1])).ravel()
    return ordered[fresh], np.bincount(cells, slopes.ravel()).reshape(-1, slopes.shape[1]).astype(slopes.dtype)


class AttentionModel:
    """``shares`` are the ids' frequencies, all above zero. Ids with close numbers share a group.
    The last weight of each way out of a fork is its log odds without context."""

    def __init__(self, shares: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        branches = -(-len(shares) // (BUSY * GROUPS))
        ways = np.full((branches, GROUPS, BUSY), 1e-30)
        ways.reshape(-1)[: len(shares)] = shares
        self.parts = {
            "embed": normal(len(shares) + 2, WIDTH),
            "place": normal(CONTEXT, WIDTH),
            "query": normal(WIDTH, WIDTH),
            "key": normal(WIDTH, WIDTH),
            "value": normal(WIDTH, WIDTH),
            "branch": np.zeros((1, branches, WIDTH + 1), np.float32),
            "group": np.zeros((branches, GROUPS, WIDTH + 1), np.float32),
            "fork": np.zeros((branches * GROUPS, BUSY, WIDTH + 1), np.float32),
        }
        for name, held in (("branch", ways.sum(axis=(1, 2))[None]), ("group", ways.sum(axis=2)), ("fork", ways.reshape(-1, BUSY))):
            self.parts[name][:, :, -1] = np.log(held / held.sum(axis=1, keepdims=True))
        self.squares = {name: np.full_like(part, 1e-8) for name, part in self.parts.items()}

    def copy(self) -> AttentionModel:
        """A model with weights of its own, to train apart."""
        own = copy.copy(self)
        own.parts, own.squares = ({name: part.copy() for name, part in parts.items()} for parts in (self.parts, self.squares))
        return own

    def _attend(self, windows: np.ndarray) -> tuple:
        p = self.parts
        x = p["embed"][windows] + p["place"]
        flat = x.reshape(-1, WIDTH)  # one large product is faster than one for each window
        k, v = (flat @ p["key"]).reshape(x.shape), (flat @ p["value"]).reshape(x.shape)
        q = (x[:, STEP:].reshape(-1, WIDTH) @ (p["query"] * np.float32(WIDTH**-0.5))).reshape(-1, STEP, WIDTH)
        scores = q @ k.transpose(0, 2, 1)
        scores += _LATER
        if len(begun := np.flatnonzero(windows[:, 0] == PAD)):  # a text's first window
            scores[begun] += np.where(windows[begun] == PAD, np.float32(-1e9), np.float32(0))[:, None, :]
        np.minimum(scores, _HIGHEST, out=scores)
        weights = np.exp(scores, out=scores)
        weights *= 1 / (weights.reshape(-1, CONTEXT) @ np.ones(CONTEXT, x.dtype)).reshape(-1, STEP, 1)
        return x, q, k, v, weights, x[:, STEP:] + weights @ v

    def _choose(self, states: np.ndarray, asked: np.ndarray) -> Iterator[tuple]:
        """For positions in the order of their ids, fork by fork: its name, the way that leads to
        the id, how likely each way is before it is divided by the sum that comes with it, and
        the forks of that name which are met, each with the positions it serves."""
        groups, branches = asked // BUSY, asked // (BUSY * GROUPS)
        for name, own, way in (("branch", branches * 0, branches), ("group", branches, groups % GROUPS), ("fork", groups, asked % BUSY)):
            weights = self.parts[name]
            starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            met = list(zip(own[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(asked)]))
            ways = np.empty((len(asked), weights.shape[1]), states.dtype)
            for fork, begin, end in met:
                np.matmul(states[begin:end], weights[fork].T, out=ways[begin:end])
            np.exp(np.minimum(ways, _HIGHEST, out=ways), out=ways)
            yield name, way, ways, ways @ np.ones(ways.shape[1], ways.dtype), met

    @staticmethod
    def _asked(hidden: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The positions with an id to predict, ordered by its group, with that id and their state."""
        asked = targets.ravel()
        at = np.flatnonzero(asked >= 0)
        at = at[np.argsort((asked[at] // BUSY).astype(np.uint16), kind="stable")]
        states = np.ones((len(at), WIDTH + 1), hidden.dtype)
        states[:, :-1] = hidden.reshape(-1, WIDTH)[at]
        return at, asked[at], states

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """The natural log probability of each window's scored ids together."""
        sums = np.zeros(len(windows))
        for i in range(0, len(windows), SCORED):
            at, asked, states = self._asked(self._attend(windows[i : i + SCORED])[-1], targets[i : i + SCORED])
            if len(at):
                own = np.arange(len(at))
                likely = sum(np.log(ways[own, way] / total) for _, way, ways, total, _ in self._choose(states, asked))
                sums[i : i + SCORED] += np.bincount(at // STEP, likely, len(sums[i : i + SCORED]))
        return sums

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, tuple]]:
        """Mean loss an id, and for every part the rows it depends on and their gradients."""
        p = self.parts
        x, q, k, v, weights, hidden = self._attend(windows)
        at, asked, states = self._asked(hidden, targets)
        own, loss, d_states, slopes = np.arange(len(at)), 0.0, np.zeros((len(at), WIDTH), x.dtype), {}
        for name, way, ways, total, met in self._choose(states, asked):
            loss -= float(np.log(ways[own, way] / total).sum()) / len(at)
            ways *= (1 / (total * np.float32(len(at))))[:, None]
            ways[own, way] -= np.float32(1 / len(at))
            d_forks = np.empty((len(met), ways.shape[1], WIDTH + 1), x.dtype)
            for d_fork, (fork, begin, end) in zip(d_forks, met):
                np.matmul(ways[begin:end].T, states[begin:end], out=d_fork)
                d_states[begin:end] += ways[begin:end] @ p[name][fork, :, :-1]
            slopes[name] = np.array([fork for fork, _, _ in met]), d_forks
        d_hidden = np.zeros((targets.size, WIDTH), x.dtype)
        d_hidden[at] = d_states
        d_hidden = d_hidden.reshape(hidden.shape)
        d_weights = d_hidden @ v.transpose(0, 2, 1)
        d_scores = weights * (d_weights - (d_weights * weights).sum(axis=2, keepdims=True))
        d_q, d_k, d_v = d_scores @ k, d_scores.transpose(0, 2, 1) @ q, weights.transpose(0, 2, 1) @ d_hidden
        d_q *= np.float32(WIDTH**-0.5)
        flat, whole = lambda a: a.reshape(-1, a.shape[-1]), slice(None)
        d_x = (flat(d_k) @ p["key"].T + flat(d_v) @ p["value"].T).reshape(x.shape)
        d_x[:, STEP:] += d_hidden + (flat(d_q) @ p["query"].T).reshape(hidden.shape)
        return loss, {
            "embed": _summed((windows.ravel() % len(p["embed"])).astype(np.min_scalar_type(len(p["embed"]))), flat(d_x)),
            "place": (whole, d_x.sum(axis=0)),
            "query": (whole, flat(x[:, STEP:]).T @ flat(d_q)),
            "key": (whole, flat(x).T @ flat(d_k)),
            "value": (whole, flat(x).T @ flat(d_v)),
        } | slopes

    def train(self, windows: np.ndarray, targets: np.ndarray, rate: float = 0.2) -> None:
        """Go once through the windows in their order. Each weight's steps shrink as its
        gradients add up (Adagrad), also over several calls."""
        for i in range(0, len(windows), TRAINED):
            for name, (rows, slope) in self.gradients(windows[i : i + TRAINED], targets[i : i + TRAINED])[1].items():
                squares = self.squares[name][rows] + slope * slope
                self.squares[name][rows] = squares
                slope *= np.float32(rate)
                slope /= np.sqrt(squares, out=squares)
                self.parts[name][rows] -= slope
