"""Plain Python values of Arrow columns, for scans that go through sorted rows in order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def python_values(column: pa.Array) -> list:
    """The same list as `column.to_pylist()` for numbers, texts, bytes, booleans and lists of these.

    Whole columns are turned at once, which takes a small part of the time.
    """
    if column.null_count == len(column):
        return [None] * len(column)
    if pa.types.is_list(column.type):
        values = [None] * len(column)
        for row in np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False)).tolist():
            values[row] = column[row].as_py()
        return values
    if column.null_count and (pa.types.is_integer(column.type) or pa.types.is_boolean(column.type)):
        # Whole numbers with gaps would become floats.
        filled = column.fill_null(False if pa.types.is_boolean(column.type) else 0)
        values = filled.to_numpy(zero_copy_only=False).astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return column.to_numpy(zero_copy_only=False).tolist()
