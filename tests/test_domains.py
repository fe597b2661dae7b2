"""Coroner, victim and phone studies against independent SQL, plus laws of the approximate jobs."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql, duck
from vigia.plans import coroner as CO
from vigia.plans import phones as PH
from vigia.plans import victims as VI

SQL_CASES = [
    (CO.cause_of_death_counts, CO.CAUSE_OF_DEATH_COUNTS_SQL),
    (CO.coroner_age_box_stats, CO.CORONER_AGE_BOX_STATS_SQL),
    (CO.coroner_age_summary, CO.CORONER_AGE_SUMMARY_SQL),
    (CO.coroner_intakes_by_month, CO.CORONER_INTAKES_BY_MONTH_SQL),
    (CO.coroner_intakes_by_weekday, CO.CORONER_INTAKES_BY_WEEKDAY_SQL),
    (CO.coroner_age_cohorts, CO.CORONER_AGE_COHORTS_SQL),
    (VI.clean_victim_records, VI.CLEAN_VICTIM_RECORDS_SQL),
    (VI.victim_null_mismatch, VI.VICTIM_NULL_MISMATCH_SQL),
    (VI.victim_year_month_crosstab, VI.VICTIM_YEAR_MONTH_CROSSTAB_SQL),
    (VI.station_crosstab, VI.STATION_CROSSTAB_SQL),
    (VI.victim_map_points, VI.VICTIM_MAP_POINTS_SQL),
    (VI.top_victim_values, VI.TOP_VICTIM_VALUES_SQL),
    (PH.phone_brand_shares, PH.PHONE_BRAND_SHARES_SQL),
    (PH.compare_phone_brand_shares, PH.COMPARE_PHONE_BRAND_SHARES_SQL),
    (PH.phone_incidents_by_month, PH.PHONE_INCIDENTS_BY_MONTH_SQL),
    (PH.compare_age_summaries, PH.COMPARE_AGE_SUMMARIES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_histogram_laws(spark, odd):
    rows = VI.victim_age_histogram(spark, odd).collect()
    _, exp = duck("SELECT dataset, count(*), min(TRY_CAST(trim(idade_pessoa) AS INTEGER)), "
                  "max(TRY_CAST(trim(idade_pessoa) AS INTEGER)) FROM victim_records "
                  "WHERE regexp_full_match(trim(idade_pessoa), '[0-9]+') GROUP BY 1", odd)
    for dataset, n, lo, hi in exp:
        mine = sorted((r for r in rows if r.dataset == dataset), key=lambda r: r.bin)
        assert [r.bin for r in mine] == list(range(10))
        assert sum(r.rows for r in mine) == n
        assert mine[0].lower == lo and abs(mine[-1].upper - hi) < 1e-9


def test_approx_distinct_streets(spark, sf001):
    got = {r.cidade: r.distinct_streets for r in PH.approx_distinct_streets(spark, sf001).collect()}
    from vigia.functions.sql_text import place_key_sql
    _, exp = duck(f"SELECT {place_key_sql('CIDADE')} AS c, count(DISTINCT LOGRADOURO) FROM incident_reports "
                  "WHERE CIDADE IS NOT NULL AND LOGRADOURO IS NOT NULL GROUP BY 1", sf001)
    assert set(got) == {c for c, _ in exp}
    assert all(abs(got[c] - n) <= 0.1 * n for c, n in exp)


def test_approx_age_quantiles(spark, sf001):
    got = {r.dataset: r for r in PH.approx_age_quantiles(spark, sf001).collect()}
    _, exp = duck("SELECT split_part(SOURCE_FILE, '/', 1), count(*), list(CAST(IDADE AS DOUBLE) ORDER BY IDADE) "
                  "FROM incident_reports WHERE IDADE IS NOT NULL AND NOT isnan(IDADE) GROUP BY 1", sf001)
    for dataset, n, ages in exp:
        r = got[dataset]
        assert r.n == n and r.q25 <= r.q50 <= r.q75
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            lo = sum(1 for a in ages if a < q)
            hi = sum(1 for a in ages if a <= q)
            assert q in ages and lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1


def test_intake_times_ignore_session_daylight_saving(spark):
    from vigia.functions.dates import day_first_timestamp
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # 04/11/2018 00:30 did not exist on Sao Paulo clocks; the text still means that wall-clock time.
        df = spark.createDataFrame([("04/11/2018 00:30:00",), ("31/02/2021 10:00:00",), ("x",)], "t string")
        got = [r[0] for r in df.select(day_first_timestamp("t").cast("string")).collect()]
        assert got == ["2018-11-04 00:30:00", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
