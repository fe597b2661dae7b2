"""Jobs that train a model when none is saved parse the incident reports once."""

from __future__ import annotations

import os

import pytest

from vigia.operators import scoring
from vigia.plans.models import score_model_evaluation
from vigia.plans.risk_model import score_requests


@pytest.mark.parametrize("job", [score_model_evaluation, score_requests])
def test_reports_are_parsed_once(spark, small, tmp_path, monkeypatch, job):
    tables = str(tmp_path / "tables")  # A path of its own, for which no earlier test saved a model.
    os.symlink(small, tables)
    parsed = []
    parse = scoring.recent_incidents
    monkeypatch.setattr(scoring, "recent_incidents", lambda *args: parsed.append(args) or parse(*args))
    assert job(spark, tables).count() > 0
    assert len(parsed) == 1
