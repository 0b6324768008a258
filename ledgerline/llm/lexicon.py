"""A minimal acyclic transducer: a set of words with one number each, in arrays that can be memory-mapped."""

from __future__ import annotations

import numpy as np


class _State:
    __slots__ = ("final", "arcs", "words", "number")

    def __init__(self):
        self.final, self.arcs, self.words, self.number = False, {}, 0, -1

    def key(self):
        return self.final, tuple((byte, id(state)) for byte, state in self.arcs.items())


def compile_words(words: list[bytes]) -> np.ndarray:
    """Compile sorted distinct words into arcs that share equal prefixes and equal suffixes.

    The result has one column per arc, sorted by its first row: state * 256 +
    byte, target state, output, and whether the target ends a word.  A word's
    outputs add up to its place in ``words``.
    """
    root, known, path, last = _State(), {}, [], b""

    def close(depth: int):
        while len(path) > depth:
            parent, byte, state = path.pop()
            state.words = state.final + sum(s.words for s in state.arcs.values())
            parent.arcs[byte] = known.setdefault(state.key(), state)

    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared)
        state = path[-1][2] if path else root
        for byte in word[shared:]:
            following = _State()
            state.arcs[byte] = following
            path.append((state, byte, following))
            state = following
        state.final, last = True, word
    close(0)
    states, rows = [root], []
    root.number = 0
    for state in states:
        before = int(state.final)
        for byte, target in state.arcs.items():
            if target.number < 0:
                target.number = len(states)
                states.append(target)
            rows.append((state.number * 256 + byte, target.number, before, target.final))
            before += target.words
    return np.array(sorted(rows), np.int64).reshape(-1, 4).T.copy()


def find_words(arcs: np.ndarray, words: list[bytes]) -> np.ndarray:
    """The place of each word, or -1; all words advance together, one byte at a time."""
    keys, targets, outputs, finals = arcs
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8)
    starts = np.cumsum(lengths) - lengths
    found = np.full(len(words), -1)
    alive = np.flatnonzero(lengths > 0) if len(keys) else np.empty(0, np.int64)
    state, place = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    depth = 0
    while len(alive):
        wanted = state[alive] * 256 + data[starts[alive] + depth]
        arc = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        right = keys[arc] == wanted
        alive, arc = alive[right], arc[right]
        state[alive] = targets[arc]
        place[alive] += outputs[arc]
        depth += 1
        ended = lengths[alive] == depth
        complete = ended & (finals[arc] == 1)
        found[alive[complete]] = place[alive[complete]]
        alive = alive[~ended]
    return found
