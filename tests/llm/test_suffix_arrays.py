"""Suffix arrays and common prefixes against sorting and comparing."""

from __future__ import annotations

import numpy as np
import pytest

from stratum.llm.suffix_arrays import common_prefixes, suffix_array


def texts():
    rng = np.random.default_rng(2)
    yield from (b"", b"a", b"aaaaaaaa", b"abababab", b"banana", b"mississippi", b"zyx", b"abc", bytes(range(256)), b"\xff\x00\xff\x00")
    for kinds in (1, 2, 3, 26, 256):
        for size in (2, 3, 10, 57, 400):
            yield bytes(rng.integers(0, kinds, size, dtype=np.uint8))
            yield bytes(rng.integers(97, 97 + min(kinds, 26), size, dtype=np.uint8)) * 3


@pytest.mark.parametrize("text", list(texts()), ids=len)
def test_order_and_prefixes(text):
    data = np.frombuffer(text, dtype=np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:])
    # Prefixes end with every stretch of 50 letters, and with the text.
    place = np.arange(len(text))
    room = np.minimum(50 - place % 50, len(text) - place)
    before, length = common_prefixes(data, order, room) if text else ((), ())
    for one, two in zip(order[:-1], order[1:]):
        shared = 0
        while shared < min(room[one], room[two]) and text[one + shared] == text[two + shared]:
            shared += 1
        assert before[two] == one and length[two] == shared
