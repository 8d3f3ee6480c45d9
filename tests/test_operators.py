"""Batch operators against the one-call-at-a-time model, on whole test tables."""

from __future__ import annotations

import os

import pytest

from depotline import jobs
from depotline.operators.operations import OPERATORS
from tests import sequential_model
from tests.helpers import assert_same_rows, sort_key

_MODEL_CACHE: dict = {}


def _model(folder, op):
    key = (folder, op)
    if key not in _MODEL_CACHE:
        _MODEL_CACHE[key] = sequential_model.run(folder, {op})
    return _MODEL_CACHE[key]


def _plain(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


@pytest.mark.parametrize("op", sorted(OPERATORS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_operator_matches_sequential_model(spark, data_root, op, folder):
    data = os.path.join(data_root, folder)
    model, expected = _model(data, op)
    outcomes, state = jobs.run_operation(spark, data, op)
    extra = [c for c in outcomes.columns if c not in ("call_id", "accepted", "reason")]
    got = [tuple(_plain(v) for v in r) for r in outcomes.select("call_id", "accepted", "reason", *extra).collect()]
    want = [(cid, acc, reason) + ((val,) if extra else ()) for cid, (_, acc, reason, val) in expected.items()]
    assert_same_rows(got, want)
    tables = model.tables()
    for name, df in state.items():
        rows = [tuple(_plain(v) for v in r) for r in df.collect()]
        cols = df.columns
        model_rows = [tuple(_plain(row.get(c)) for c in cols) for row in tables[name]]
        assert sorted(rows, key=sort_key) == sorted(model_rows, key=sort_key), f"table {name} differs"
