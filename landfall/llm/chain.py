"""Linear-chain conditional random fields over hashed features, in numpy.

Sequences of a batch run side by side: they are sorted by length, and each step
works on the words at one position of all sequences that reach it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Feature ids are below this power of two.
FEATURE_BITS = 18


@dataclass
class Features:
    """Feature ids of words: ``fixed`` has as many for each word, ``loose`` any number."""

    fixed: np.ndarray  #: words x features
    loose: np.ndarray | None = None  #: ids of all words in order
    firsts: np.ndarray | None = None  #: where each word begins in ``loose``; no word has none

    def take(self, words: np.ndarray) -> Features:
        """The features of some words."""
        if self.loose is None:
            return Features(self.fixed[words])
        lengths = np.diff(self.firsts, append=len(self.loose))[words]
        firsts = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(self.firsts[words] - firsts, lengths)
        return Features(self.fixed[words], self.loose[at], firsts)


def bucket(hashes: np.ndarray, salt: int) -> np.ndarray:
    """Feature ids of 64-bit hashes; each kind of feature has a salt of its own."""
    mixed = (hashes.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _steps(firsts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each position, the words there; sequences keep their place and drop out at the end."""
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    active = len(lengths)
    for t in range(int(lengths[0]) if len(lengths) else 0):
        active = int(np.searchsorted(-lengths[:active], -t, "left"))
        yield firsts[:active] + t


@dataclass
class Chain:
    """``weights`` scores labels by feature, ``moves[i, j]`` a step from label i to j."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: Features) -> np.ndarray:
        """The score of each label for each word, before transitions."""
        total = self.weights[features.fixed[:, 0]].copy()
        for k in range(1, features.fixed.shape[1]):
            total += self.weights[features.fixed[:, k]]
        if features.loose is not None:
            for label in range(total.shape[1]):
                total[:, label] += np.add.reduceat(self.weights[:, label][features.loose], features.firsts)
        return total

    def decode(self, scores: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The label of each word on the best path through each sequence (Viterbi)."""
        best = np.zeros(len(scores), np.int8)
        steps = list(_steps(firsts, lengths))
        came_from, so_far = [], None
        for words in steps:
            if so_far is None:
                so_far = scores[words]
                continue
            ways = so_far[: len(words), :, None] + self.moves
            back = ways.argmax(1)
            came_from.append(back)
            new = np.take_along_axis(ways, back[:, None, :], 1)[:, 0] + scores[words]
            so_far = np.concatenate([new, so_far[len(words) :]])  # ended sequences keep their last scores
        if so_far is None:
            return best
        at = so_far.argmax(1)
        for t in range(len(steps) - 1, -1, -1):
            n = len(steps[t])
            best[steps[t]] = at[:n]
            if t:
                at[:n] = came_from[t - 1][np.arange(n), at[:n]]
        return best

    def posteriors(self, scores: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each label for each word, and the expected number of each move.

        Forward-backward, each step scaled to sum to one.
        """
        likely = np.exp(scores - scores.max(1, keepdims=True))
        moves = np.exp(self.moves - self.moves.max())
        forward = np.zeros_like(likely)
        steps = list(_steps(firsts, lengths))
        for t, words in enumerate(steps):
            now = likely[words] if t == 0 else (forward[words - 1] @ moves) * likely[words]
            forward[words] = now / now.sum(1, keepdims=True)
        result, crossed = forward.copy(), np.zeros_like(moves)
        backward = np.ones((len(firsts), likely.shape[1]), likely.dtype)
        for t in range(len(steps) - 2, -1, -1):
            ahead = steps[t + 1]
            n = len(ahead)
            onward = likely[ahead] * backward[:n]
            before = forward[ahead - 1]
            back = onward @ moves.T
            norm = (before * back).sum(1, keepdims=True)
            crossed += moves * ((before / norm).T @ onward)
            backward[:n] = back / back.sum(1, keepdims=True)
            both = before * back / norm
            result[ahead - 1] = both
        return result, crossed


def empty_chain(labels: list[str]) -> Chain:
    """A chain that prefers no label and no move."""
    size = 1 << FEATURE_BITS
    return Chain(labels, np.zeros((size, len(labels)), np.float32), np.zeros((len(labels), len(labels)), np.float32))


def fit_chain(
    labels: list[str],
    features: Features,
    truth: np.ndarray,
    firsts: np.ndarray,
    lengths: np.ndarray,
    epochs: int = 6,
    batch: int = 64,
    rate: float = 0.3,
    seed: int = 5,
) -> Chain:
    """A chain fitted to labelled sequences by its likelihood, with Adagrad steps."""
    chain = empty_chain(labels)
    seen_weights, seen_moves = np.full_like(chain.weights, 1e-2), np.full_like(chain.moves, 1e-2)
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        shuffled = order.permutation(len(firsts))
        for begin in range(0, len(shuffled), batch):
            part = shuffled[begin : begin + batch]
            counts = lengths[part]
            local = np.cumsum(counts) - counts
            words = np.arange(counts.sum()) + np.repeat(firsts[part] - local, counts)
            here, target = features.take(words), truth[words]
            chances, crossed = chain.posteriors(chain.scores(here), local, counts)
            chances[np.arange(len(words)), target] -= 1
            ids = [here.fixed.ravel()]
            owners = [np.repeat(np.arange(len(words)), here.fixed.shape[1])]
            if here.loose is not None:
                ids.append(here.loose)
                owners.append(np.repeat(np.arange(len(words)), np.diff(here.firsts, append=len(here.loose))))
            touched, where = np.unique(np.concatenate(ids), return_inverse=True)
            owner = np.concatenate(owners)
            slope = np.stack(
                [np.bincount(where, chances[owner, k], len(touched)) for k in range(len(labels))], 1
            ).astype(np.float32) / len(part)
            inner = np.ones(len(words), bool)
            inner[local] = False
            after = np.flatnonzero(inner)
            np.subtract.at(crossed, (target[after - 1], target[after]), 1)
            crossed /= len(part)
            seen_weights[touched] += slope**2
            seen_moves += crossed**2
            chain.weights[touched] -= rate * slope / np.sqrt(seen_weights[touched])
            chain.moves -= rate * crossed / np.sqrt(seen_moves)
    return chain
