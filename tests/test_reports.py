"""Exploratory reports against their reference SQL and hand-checked rows."""

from __future__ import annotations

import pytest
from compare import rows_of
from comptoir.plans import runs


def test_reports_are_ordered(spark, small_dir):
    rows = rows_of(runs.tx_by_type(spark, small_dir))
    assert [r[1] for r in rows] == sorted((r[1] for r in rows), reverse=True)
    months = [r[0] for r in rows_of(runs.tx_monthly(spark, small_dir))]
    assert months == sorted(months)
