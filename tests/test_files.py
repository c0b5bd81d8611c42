"""Readers for real files, on files that the tests write.  Their contents are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from kiln.operators.roles import Roles, category_values, features_from_roles, load_roles, save_roles


def test_features_follow_from_the_roles(spark, tmp_path):
    rows = [(1, "t", 2.0, float("nan"), " b", 5, "x"), (1, "t", 2.0, float("nan"), " b", 5, "x"), (2, None, None, 7.0, None, 10, "y"), (3, "u", 1.0, None, "B", None, "z")]
    table = spark.createDataFrame(rows, "k long, y string, w double, n double, c string, d int, gone string")
    roles = Roles(key="k", target="y", weight="w", numeric=["n"], left_out=["gone", "never there"])
    save_roles(roles, category_values(table, roles.categorical(table)), str(tmp_path))
    stored, values = load_roles(spark, str(tmp_path))
    got = sorted(tuple(r) for r in features_from_roles(table, stored, values).select("row_key", "target", "weight", "features").collect())
    # c: ' b', 'B', 'NA'; d: '10', '5', 'NA'
    assert got == [(1, "t", 2.0, [0, 1, 0, 0, 0, 1, 0]), (2, None, 0.0, [7, 0, 0, 1, 1, 0, 0]), (3, "u", 1.0, [0, 0, 1, 0, 0, 0, 1])]
    with pytest.raises(ValueError):
        features_from_roles(table, Roles(key="k", target="y", numeric=["absent"]), values)
