"""Town studies and the exported profile matrix against independent SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from vigia.plans import towns as T


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (T.city_crime_rates, T.CITY_CRIME_RATES_SQL), (T.street_concentration, T.STREET_CONCENTRATION_SQL),
    ])
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), sql, folder)
