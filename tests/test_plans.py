"""Physical plans of the table jobs: no pair-producing joins, and column pruning on the message rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from landgate.plans import flows, landing

# Jobs that need every stored column of a message row.
WHOLE_ROWS = {"dedupe_communications", "flatten_recipients"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["rows_in_rejected_files", "quarantine_plan", "rejection_rate_daily"])
def test_reports_use_verdicts_computed_once(spark, sf0001, name):
    assert "data_type" not in plan_text(getattr(landing, name)(spark, sf0001))
