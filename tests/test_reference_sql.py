"""Each job equals its reference SQL (DuckDB) on the small and the odd table sets."""

from __future__ import annotations

import pytest

from compare import differences, normalize


def test_numbers_rounded_apart_are_equal():
    got, want = (normalize([{"a": "x", "b": value}], ["a", "b"]) for value in (1.0359375, 1.0359374999999998))
    assert differences(got, want) == ([], [])
    assert differences(got, normalize([{"a": "x", "b": 1.0361}], ["a", "b"]))[0]
