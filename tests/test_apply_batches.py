"""A sequence of batches equals the same calls applied one at a time."""

from __future__ import annotations

import os

import pytest

from depotline import jobs
from depotline.operators import intake
from tests import sequential_model


def test_each_batch_sees_all_earlier_ones(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    model = sequential_model.Model(data)
    calls = [c for c in sequential_model.intake(data) if c["valid"]]
    expected = {}
    for op in jobs.OPENING_SEQUENCE:
        for c in sorted((c for c in calls if c["proc"] == op), key=lambda c: (c["ts"], c["call_id"])):
            expected[c["call_id"]], _ = model.apply(op, c["params"])
    rows = jobs.apply_batches(spark, data).collect()
    assert len(rows) == len(expected)
    assert {r["call_id"]: r["reason"] for r in rows} == expected
    assert all(r["accepted"] == (r["reason"] is None) for r in rows)
