"""Large CSV files read by many tasks equal those read by one."""

from __future__ import annotations

import csv
import os
import random

import pytest
from worklens.sources.sheets import _bytes


def sheet(scratch, name, rows, end):
    folder = scratch.removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=end)
        writer.writerow(["Client", "Note", "Hours"])
        writer.writerows(rows)


@pytest.mark.parametrize(("text", "size"), [("134217728b", 128 << 20), ("128MB", 128 << 20), ("1g", 1 << 30), ("1000", 1000)])
def test_sizes_in_settings(text, size):
    assert _bytes(text) == size
