"""Arrow columns as Python values."""

from __future__ import annotations

import pyarrow as pa
import pytest

from depotline.functions.arrow_values import python_values


@pytest.mark.parametrize(
    "column",
    [
        pa.array([1, None, 2**62 + 1], pa.int64()),
        pa.array([1, 2**62 + 1], pa.int64()),
        pa.array([1, None, 3], pa.int32()),
        pa.array([True, None, False]),
        pa.array([True, False]),
        pa.array(["a", None, "é"]),
        pa.array([b"a", None, b"\xff"]),
        pa.array([["a", "b"], None, []], pa.list_(pa.string())),
        pa.array([None, None], pa.int64()),
        pa.array([], pa.string()),
    ],
)
def test_values_equal_those_taken_one_by_one(column):
    for part in (column, column[1:]):
        values = python_values(part)
        assert values == part.to_pylist()
        assert [type(value) for value in values] == [type(value) for value in part.to_pylist()]
