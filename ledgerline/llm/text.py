"""Words of whole texts as 64-bit hashes, computed on byte arrays.

A text is read as UTF-8 bytes with A-Z in lower case.  Which bytes belong to
words depends on the operator; every byte of a character beyond ASCII is a
word byte in all of them, so bytes and characters give the same words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Memory stays bounded for texts of any length: they are read in parts of this many bytes, cut between words.
PART_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_CODES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


def word_table(separators) -> bytes:
    """A table for bytes.translate: separators become spaces, A-Z become a-z."""
    table = bytearray(range(256))
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    for byte in separators:
        table[byte] = 32
    return bytes(table)


# Words are runs of anything but white space.
BLANK_SEPARATED = word_table(b"\x20\x09\x0a\x0b\x0c\x0d")

# Words are runs of digits, letters a-z and characters beyond ASCII.
ALPHANUMERIC = word_table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = 0x2545F4914F6CDD1D
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
                 for b in (base, pow(base, -1, 2**64)))


def text_bytes(text) -> bytes:
    """UTF-8 bytes; nothing for a missing text."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def parts(data: bytes):
    """Cut translated bytes between words into parts of about PART_BYTES."""
    start = 0
    while len(data) - start > PART_BYTES:
        cut = data.rfind(b" ", start, start + PART_BYTES) + 1 or data.find(b" ", start + PART_BYTES) + 1 or len(data)
        yield data[start:cut]
        start = cut
    yield data[start:]


def word_hashes(text, table: bytes = BLANK_SEPARATED) -> np.ndarray:
    """One 64-bit hash per word of the whole text, in order; equal words have equal hashes."""
    found = []
    for part in parts(text_bytes(text).translate(table)):
        codes = np.frombuffer(part, np.uint8)
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = codes != 32
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        up, down = _powers(max(PART_BYTES, 1 << len(part).bit_length()))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_CODES[codes] * up[:len(codes)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(found)


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """One hash per run of ``k`` consecutive words (none if there are fewer)."""
    n = max(0, len(words) - k + 1)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = (total + words[i:i + n]) * _ODD
    return mix(total)
