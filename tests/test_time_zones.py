"""Results do not depend on the session time zone."""

import pytest

from linesman.plans import cleaning, reports
from linesman.sources import workbooks
from tests.compare import data_dir, normalized

JOBS = [reports.late_stat_rows, reports.player_profile, cleaning.parse_contract_dates,
        cleaning.expired_contracts, workbooks.workbook_extract, reports.team_match_activity]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_other_zone(spark, job):
    source = data_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = normalized(tuple(r) for r in job(spark, source).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = normalized(tuple(r) for r in job(spark, source).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


def test_impossible_contract_date_fails_without_ansi(spark, tmp_path):
    from tests import golden

    # A made-up impossible contract date.
    bad = [p if p[0] != 12 else p[:4] + ("2025-02-30",) + p[5:] for p in golden.PLAYERS]
    src = golden.write_golden(spark, str(tmp_path), players=bad)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        with pytest.raises(Exception, match="unparseable ContractUntil"):
            cleaning.parse_contract_dates(spark, src).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
