"""Suffix arrays and common prefixes against plain sorting."""

import random

import numpy as np
import pytest

from tidewatch.llm.suffixes import common_prefixes, suffix_array


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abcd", bytes(range(255)), b"xyz\xff"])
def test_equals_plain_sorting(letters):
    rng = random.Random(len(letters))
    for size in [0, 1, 2, 3, 5, 8, 30, 400]:
        for _ in range(12):
            data = bytes(rng.choice(letters) for _ in range(size)).replace(b"\xff\xff", b"\xffx")
            array = suffix_array(np.frombuffer(data, np.uint8))
            order = sorted(range(len(data)), key=lambda i: data[i:])
            assert array.tolist() == order
            if len(data) < 2:
                continue
            shared = [0] + [next((k for k in range(len(data)) if data[a + k : a + k + 1] != data[b + k : b + k + 1] or b + k >= len(data)
                                  or a + k >= len(data)), 0) for a, b in zip(order, order[1:])]
            assert common_prefixes(np.frombuffer(data, np.uint8), array, 20).tolist() == [min(s, 20) for s in shared]
