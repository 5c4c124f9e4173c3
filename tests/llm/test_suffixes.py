"""Suffix arrays and common prefixes against sorted suffixes."""

import random

import numpy as np

from cardmill.llm import suffixes


def check(text):
    order = sorted(range(len(text)), key=lambda i: text[i:])
    got = suffixes.suffix_array(np.array(text))
    assert got.tolist() == order, text
    prefixes = [0] * len(text)
    for a, b in zip(order, order[1:], strict=False):
        while max(a, b) + prefixes[b] < len(text) and text[a + prefixes[b]] == text[b + prefixes[b]]:
            prefixes[b] += 1
    assert suffixes.permuted_prefixes(np.array(text), got).tolist() == prefixes, text


def test_small_and_regular_texts():
    for text in ([3], [1, 1], [2, 1], [0] * 50, [0, 1] * 40, list(b"mississippi"), list(b"abracadabra" * 9), list(range(60)), list(range(60))[::-1]):
        check(text)


def test_random_texts_of_all_alphabets():
    rng = random.Random(3)
    for n in range(600):
        size = rng.choice([2, 3, 5, 30, 1000])
        text = [rng.randrange(size) for _ in range(rng.randrange(1, 80))]
        check(text * rng.choice([1, 1, 2, 5]))


def test_long_text():
    rng = random.Random(9)
    part = [rng.randrange(4) for _ in range(3000)]
    check(part + [rng.randrange(300) for _ in range(2000)] + part + [7] * 300)
