"""More jobs stated as independent SQL, checked on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from vigia.plans import ingest as G


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reporting_delay_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    df = G.reporting_delay(spark, tables)
    assert_matches_sql(df, G.REPORTING_DELAY_SQL, tables)
    assert all(abs(sum(r.share for r in df.collect() if r.dataset == d) - 100) < 1e-6
               for d in {r.dataset for r in df.collect()})


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vehicle_features_sql(spark, request, folder):
    from vigia.plans import models as M
    tables = request.getfixturevalue(folder)
    assert_matches_sql(M.prepare_vehicle_features(spark, tables), M.PREPARE_VEHICLE_FEATURES_SQL, tables)
