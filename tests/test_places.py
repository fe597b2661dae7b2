"""Postal cleaning, the bridge and place search against independent SQL and the service's known cases."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from vigia.plans import places as PL

SQL_CASES = [
    (PL.postal_with_city, PL.POSTAL_WITH_CITY_SQL),
    (PL.build_postal_bridge, PL.BUILD_POSTAL_BRIDGE_SQL),
    (PL.find_postal_duplicates, PL.FIND_POSTAL_DUPLICATES_SQL),
    (PL.search_locations, PL.SEARCH_LOCATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_service_cases(spark, tmp_path):
    """The service's own seven searches over a two-street index, with rows asserted."""
    root = str(tmp_path)
    spark.createDataFrame(
        [("1", "limeira", "vila claudia", "rua a", "limeira|vila claudia|rua a", "5215", "1", "1234567"),
         ("2", "birigui", "centro", "rua b", "birigui|centro|rua b", "7", "2", "7654321")],
        "location_code string, cidade string, bairro string, logradouro string, location string, "
        "neighborhood_code string, city_code string, cep string").write.parquet(f"{root}/place_index.parquet")
    spark.createDataFrame([("5215", f"0318000{i}") for i in range(1, 8)], "neighborhood_code string, cep string") \
        .write.parquet(f"{root}/place_postal.parquet")
    queries = ['{"city": "lim"}', '{"zip_code": "03180002"}', '{"neighborhood": "vila"}', '{}',
               '{"city": "s."}', '{"zip_code": "012"}', '{"neighborhood": "jardim"}',
               '{"city": "LIMÉ", "neighborhood": "Cláu"}']
    spark.createDataFrame([(i, "/location", q) for i, q in enumerate(queries)],
                          "request_id long, endpoint string, query string").write.parquet(f"{root}/api_requests.parquet")
    got = sorted(tuple(r) for r in PL.search_locations(spark, root).collect())
    assert got == [(0, "ok", "limeira", None, None), (1, "ok", "limeira", "vila claudia", "03180002"),
                   (2, "ok", None, "vila claudia", None), (3, "invalid", None, None, None),
                   (4, "not_found", None, None, None), (5, "not_found", None, None, None),
                   (6, "not_found", None, None, None), (7, "ok", "limeira", "vila claudia", None)]
