"""A linear-chain conditional random field that marks personal data word by word.

A word's features are its shape and the shapes of the words around it, and whether
those are words that ordinarily stand near personal data.  Each feature has a weight
for every label, and every two labels in a row have one too.  Weights are fitted by
gradient descent on the likelihood of labelled lines; the best labels of new sentences
are found by the Viterbi algorithm, many sentences at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

ROUNDS = 150
STEP = 0.1
PENALTY = 1e-4
PUNCTUATION = ".,;:!?()[]<>\"'"
SPACE = " \t\n\r\x0b\x0c"
WORD = re.compile(f"[^{SPACE}]+")
MARKED = re.compile(r"\[(\w+) ([^\]]+)\]")
REPEATED = re.compile(r"(.)\1+", re.DOTALL)
# Positions of the words whose features count, relative to the word itself.
AROUND = (0, -1, -2, 1)
CACHED_WORDS = 1 << 18
SENTENCES = 512


class _Shapes(dict):
    """Letters as ``X`` and ``x``, digits as ``d``, other characters as they are."""

    def __missing__(self, point: int) -> str:
        c = chr(point)
        self[point] = "d" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c
        return self[point]


SHAPES = _Shapes()


def looks(word: str, cues: frozenset[str]) -> tuple[str, str, str]:
    """What is known of a word: its shape, the shape without repeats, and the word itself if it is a cue."""
    form = word.translate(SHAPES)
    bare = word.strip(PUNCTUATION).lower()
    return form[:16] if "d" in form else "", REPEATED.sub(r"\1+", form)[:16], bare if bare in cues else ""


def read_marks(line: str, kinds: tuple[str, ...]) -> tuple[list[str], list[int]]:
    """Words and labels of a line with marks such as ``[name Ada Byron]``.

    Ordinary words have label 0; the first word of the n-th kind's mark has
    ``2 * n - 1`` and the others ``2 * n``.
    """
    words, labels, at = [], [], 0
    for mark in [*MARKED.finditer(line), None]:
        plain = WORD.findall(line[at:mark.start() if mark else None])
        if at and plain and line[at] not in SPACE:  # punctuation right behind a mark belongs to its last word
            words[-1] += plain.pop(0)
        words += plain
        labels += [0] * (len(words) - len(labels))
        if mark:
            inside = WORD.findall(mark[2])
            first = 2 * kinds.index(mark[1]) + 1
            words += inside
            labels += [first] + [first + 1] * (len(inside) - 1)
            at = mark.end()
    return words, labels


def shifted(position: int) -> tuple[slice, slice]:
    """Places in a row of words, and the places of their neighbours at this relative position."""
    if position < 0:
        return slice(-position, None), slice(None, position)
    return slice(None, -position or None), slice(position, None)


class Tagger:
    """Labels words; ``weights`` maps each relative position and feature to a weight per label."""

    def __init__(self, kinds: tuple[str, ...], cues: frozenset[str], weights: dict[tuple, np.ndarray], following: np.ndarray):
        self.kinds, self.cues, self.weights, self.following = kinds, cues, weights, following
        self._numbers: dict[str, int] = {}
        self._looks: dict[tuple, int] = {}
        self._scores: list[np.ndarray] = []

    def __reduce__(self):
        return Tagger, (self.kinds, self.cues, self.weights, self.following)

    def _number(self, word: str) -> int:
        """The number of a word's looks, whose scores are worked out once."""
        found = looks(word, self.cues)
        if found not in self._looks:
            self._looks[found] = len(self._scores)
            nothing = np.zeros(len(self.following))
            self._scores.append(np.array([sum((self.weights.get((position, at, feature), nothing) for at, feature in enumerate(found)), nothing)
                                          for position in AROUND]))
        return self._looks[found]

    def labels(self, words: list[str], sentence: np.ndarray) -> np.ndarray:
        """The best label of every word; ``sentence`` numbers the sentences, which ascend from 0."""
        found = np.zeros(len(words), dtype=np.int64)
        if not words:
            return found
        if len(self._numbers) > CACHED_WORDS:
            self._numbers, self._looks, self._scores = {}, {}, []
        for word in set(words) - self._numbers.keys():
            self._numbers[word] = self._number(word)
        numbers = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        table = np.array(self._scores, dtype=np.float32)
        scores = table[numbers, 0]
        for slot, position in enumerate(AROUND[1:], 1):
            to, of = shifted(position)
            scores[to] += table[numbers[of], slot] * (sentence[to] == sentence[of])[:, None]
        # Where no word of a sentence may gain by another label, all are ordinary, and no search is needed.
        reach = self.following.max(axis=0) + np.maximum(self.following[:, 0] - self.following[0, 0], 0) - self.following[0, 0]
        gains = (scores + reach)[:, 1:].max(axis=1) > scores[:, 0]
        starts = np.flatnonzero(np.diff(sentence, prepend=-1))
        lengths = np.diff(np.append(starts, len(words)))
        open_ones = np.unique(sentence[gains])
        open_ones = open_ones[np.argsort(lengths[open_ones], kind="stable")]
        for at in range(0, len(open_ones), SENTENCES):
            some = open_ones[at:at + SENTENCES]
            self._viterbi(scores, starts[some], lengths[some], found)
        return found

    def _viterbi(self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, found: np.ndarray) -> None:
        """Write the best labels of some sentences, the shortest first, into ``found``."""
        best = self.following[0] + scores[starts]
        came = []
        for step in range(1, int(lengths[-1])):
            alive = np.searchsorted(lengths, step, side="right")  # sentences before it have ended
            paths = best[alive:, :, None] + self.following
            before = np.tile(np.arange(best.shape[1]), (len(best), 1))
            before[alive:] = paths.argmax(axis=1)
            best[alive:] = paths.max(axis=1) + scores[starts[alive:] + step]
            came.append(before)
        label, rows = best.argmax(axis=1), np.arange(len(best))
        for step in range(int(lengths[-1]) - 1, -1, -1):
            alive = np.searchsorted(lengths, step, side="right")
            found[starts[alive:] + step] = label[alive:]
            if step:
                label = came[step - 1][rows, label]


def fit(lines: Iterable[tuple[list[str], list[int]]], kinds: tuple[str, ...]) -> Tagger:
    """Fit a tagger to lines of words with their labels (see ``read_marks``).

    The ordinary words of lines with other labels become cues.
    """
    lines = [line for line in lines if line[0]]
    cues = frozenset(word.strip(PUNCTUATION).lower() for words, labels in lines if any(labels)
                     for word, label in zip(words, labels) if not label)
    count = 2 * len(kinds) + 1
    following = np.zeros((count, count))
    if not lines:
        return Tagger(kinds, cues, {}, following)
    longest = max(len(words) for words, _ in lines)
    seen: dict[tuple, int] = {}
    truth, numbers = np.full((len(lines), longest), -1), np.zeros((len(lines), longest), dtype=np.int64)
    for row, (words, labels) in enumerate(lines):
        truth[row, :len(words)] = labels
        numbers[row, :len(words)] = [seen.setdefault(looks(word, cues), len(seen)) for word in words]
    real = truth >= 0
    wanted = np.eye(count)[np.maximum(truth, 0)] * real[:, :, None]
    steps = np.einsum("rti,rtj->ij", wanted[:, :-1], wanted[:, 1:], optimize=True) + np.outer(np.eye(count)[0], wanted[:, 0].sum(axis=0))

    features: dict[tuple, int] = {}
    cells = np.array([[[features.setdefault((position, at, feature), len(features)) for at, feature in enumerate(found)]
                       for position in AROUND] for found in seen])
    weights = np.zeros((len(features), count))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (weights, following)]
    for turn in range(1, ROUNDS + 1):
        table, scores = weights[cells].sum(axis=2), np.zeros_like(wanted)
        for slot, position in enumerate(AROUND):
            to, of = shifted(position)
            scores[:, to] += table[numbers[:, of], slot] * real[:, of, None]
        chance, expected = _chances(scores, following, real)
        off, slope = chance - wanted, np.zeros_like(weights)
        for slot, position in enumerate(AROUND):
            to, of = shifted(position)
            at, some = numbers[:, of][real[:, of]], off[:, to][real[:, of]]
            by_looks = np.stack([np.bincount(at, column, len(seen)) for column in some.T], axis=1)
            for column in cells[:, slot].T:
                np.add.at(slope, column, by_looks)
        for values, slope, (mean, square) in zip((weights, following), (slope, expected - steps), moments):
            slope = slope / len(lines) + PENALTY * values
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            values -= STEP * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return Tagger(kinds, cues, {feature: weights[at] for feature, at in features.items()}, following)


def _chances(scores: np.ndarray, following: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of every label at every word, and the expected number of each two labels in a row."""
    odds = np.exp(scores - scores.max(axis=2, keepdims=True))
    moves = np.exp(following)
    forward, backward = np.zeros_like(odds), np.ones_like(odds)
    forward[:, 0] = moves[0] * odds[:, 0]
    forward[:, 0] /= forward[:, 0].sum(axis=1, keepdims=True)
    last = scores.shape[1] - 1
    for at in range(1, last + 1):
        forward[:, at] = (forward[:, at - 1] @ moves) * odds[:, at]
        forward[:, at] /= forward[:, at].sum(axis=1, keepdims=True)
    for at in range(last - 1, -1, -1):
        after = (odds[:, at + 1] * backward[:, at + 1]) @ moves.T
        backward[:, at] = np.where(real[:, at + 1, None], after / after.sum(axis=1, keepdims=True), 1)
    chance = forward * backward
    chance = chance / chance.sum(axis=2, keepdims=True) * real[:, :, None]
    # How likely two labels are in a row, over all rows and places; each place's chances add up to 1.
    before, after = forward[:, :-1], (odds * backward)[:, 1:] * real[:, 1:, None]
    total = ((before @ moves) * after).sum(axis=2, keepdims=True)
    pairs = moves * np.einsum("rti,rtj->ij", before / np.where(total > 0, total, 1), after, optimize=True)
    return chance, pairs + np.outer(np.eye(len(moves))[0], chance[:, 0].sum(axis=0))
