"""Spelling variants against brute-force comparisons of all words."""

import random

import numpy as np
import pytest

from ledgerline.llm import spelling
from ledgerline.llm.spelling import near_words, neighbour_hashes, reduced_hashes, spelling_variants, word_counts


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def expected_forms(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("chunk", [40, 2**19])
def test_variants_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(spelling, "CHUNK", chunk)
    rng = random.Random(13)
    counts = {}
    for _ in range(40):
        word = "".join(rng.choice("abcéÿ") for _ in range(rng.randint(4, 9)))
        for _ in range(12):
            counts.setdefault(word, rng.choice([3, 5, 9, 20, 50, 200]))
            place = rng.randrange(len(word))
            word = word[:place] + rng.choice(["", "a", "é", word[place] * 2]) + word[place + 1:] or "a"
    # Longer chains than one round of doubling reaches, and a word of 30,000 letters with one letter less.
    counts |= {"x" * (10 + i): 3 * 2**i for i in range(9)} | {"long" * 7_500: 10, "long" * 7_499 + "lon": 3}
    rows = [(w, n, "own", "own") for w, n in counts.items()] + [(None, 5, "", ""), ("", 5, "", "")]
    frame = spark.createDataFrame(rows, "word string, n long, near string, form string")
    assert {tuple(r) for r in spelling_variants(frame).collect()} == expected_forms(counts)
    assert spelling_variants(frame.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße strasse STRASSE, Éclair éclair", "straSSe x2strasse", None, "", "12 34"] + ["tree trees"] * 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    assert {tuple(r) for r in word_counts(docs).collect()} == {("strasse", 4), ("trees", 3)}
    assert {r.word for r in word_counts(docs, min_letters=1, min_count=1).collect()} \
        == {"straße", "strasse", "Éclair", "éclair", "x", "tree", "trees"}


def test_neighbours_of_reduced_words_are_complete_and_distinct():
    rng = np.random.default_rng(2)
    for length in (1, 2, 5, 9):
        rows = rng.integers(0, 3, (4, length))
        found = {i: [] for i in range(4)}
        for numbers, hashes in neighbour_hashes(rows, 3):
            for i, h in zip(numbers.tolist(), hashes.tolist()):
                found[i].append(h)
        for i, word in enumerate(rows.tolist()):
            near = {tuple(word)} | {tuple(word[:p] + word[p + 1:]) for p in range(length)}
            near |= {tuple(word[:p] + [s] + word[p + e:]) for p in range(length + 1) for s in range(3) for e in (0, 1)}
            assert sorted(found[i]) == sorted(int(reduced_hashes(np.array([w], int).reshape(1, -1))[0]) if w else 0
                                              for w in near)


def test_near_words_go_both_ways(spark):
    frame = spark.createDataFrame([("colour", 5), ("color", 9), ("colors", 3)], "word string, n long")
    assert {tuple(r) for r in near_words(frame).collect()} \
        == {("colour", "color", 9), ("color", "colour", 5), ("color", "colors", 3), ("colors", "color", 9)}
