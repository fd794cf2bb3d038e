"""Helpers of the corpus operators."""

import numpy as np

from tideline.llm.common import row_ranges


def test_row_ranges_cover_all_rows_in_bounded_parts():
    rng = np.random.default_rng(1)
    for sizes in ([], [0, 0], [500], [5, 500, 5, 5], rng.integers(0, 60, 1000)):
        sizes = np.array(sizes, np.int64)
        parts = list(row_ranges(sizes, 100))
        assert [i for a, b in parts for i in range(a, b)] == list(range(len(sizes)))
        assert all(sizes[a + 1:b].sum() <= 100 for a, b in parts)
