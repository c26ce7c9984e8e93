"""Casualty outcomes on small made-up rows: ties, gaps, NULLs and repeats."""

import datetime

from crashlens.plans import outcomes as O

COLUMNS = (
    "CRASH_ID long, UNIT_NBR int, EXTRACT_TS timestamp, CRASH_TS timestamp, CONTRIB_FACTR_1_ID string, "
    "VEH_BODY_STYL_ID string, TOT_INJRY_CNT int, DEATH_CNT int"
)


def _units(spark, rows):
    """Rows as (crash, unit, extract day, crash month as (year, month) or None, factor, style, injuries, deaths)."""
    day = lambda n: datetime.datetime(2025, 1, n)
    month = lambda m: m and datetime.datetime(*m, 15)
    return spark.createDataFrame([(c, u, day(e), month(m), f, s, i, d) for c, u, e, m, f, s, i, d in rows], COLUMNS)


def test_factors_share_a_rank_and_old_versions_do_not_count(spark):
    units = _units(spark, [
        (1, 1, 1, None, "SPEED", None, 50, 0),
        (1, 1, 2, None, "SPEED", None, 2, 1),
        (1, 1, 2, None, "SPEED", None, 2, 1),
        (2, 1, 1, None, None, None, 3, None),
        (3, 1, 1, None, "NONE", None, None, None),
    ])
    got = {tuple(r) for r in O.contributing_factor_casualties(units).collect()}
    assert got == {(1, "SPEED", 2, 1), (1, None, 3, 0), (3, "NONE", 0, 0)}


def test_months_without_crashes_are_listed_and_sums_need_twelve_months(spark):
    units = _units(spark, [
        (1, 1, 1, (2023, 1), None, None, 1, 2),
        (2, 1, 1, (2024, 1), None, None, None, 5),
        (3, 1, 1, None, None, None, 9, 9),
    ])
    got = sorted(tuple(r) for r in O.monthly_casualty_trend(units).collect())
    assert len(got) == 13
    assert got[0] == (datetime.date(2023, 1, 1), 1, 1, 2, None, None)
    assert got[11] == (datetime.date(2023, 12, 1), 0, 0, 0, None, 2)
    assert got[12] == (datetime.date(2024, 1, 1), 1, 0, 5, 2, 5)
    assert O.monthly_casualty_trend(units.where("CRASH_TS IS NULL")).collect() == []


def test_only_crashes_of_two_units_are_collisions(spark):
    units = _units(spark, [
        (1, 1, 1, None, None, "PICKUP", 1, 0),
        (1, 2, 1, None, None, None, 0, 1),
        (2, 1, 1, None, None, "PICKUP", 7, 7),
        (3, 1, 1, None, None, "PICKUP", 2, None),
        (3, 5, 1, None, None, "PICKUP", 3, None),
        (O.UNLINKED_CRASH, 1, 1, None, None, "PICKUP", 8, 8),
        (O.UNLINKED_CRASH, 2, 1, None, None, "PICKUP", 8, 8),
    ])
    got = {tuple(r) for r in O.collision_partner_outcomes(units).collect()}
    assert got == {("PICKUP", None, 1, 1, 0), (None, "PICKUP", 1, 0, 1), ("PICKUP", "PICKUP", 2, 5, 0)}


def test_unlinked_reports_are_crashes_of_their_own(spark):
    person = "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string, PRSN_INJRY_SEV_ID string, PRSN_BAC_TEST_RSLT double, DRVR_LIC_STATE_ID string"
    rows = [
        (1, 1, 1, "DRIVER", "KILLED", 0.08, "TX"),
        (1, 1, 1, "DRIVER", "KILLED", 0.08, "TX"),
        (1, None, 1, "PEDESTRIAN", "KILLED", None, None),
        (2, 1, 1, "DRIVER", "KILLED", float("nan"), "TX"),
        (O.UNLINKED_CRASH, 1, 1, "DRIVER", None, 0.2, None),
        (O.UNLINKED_CRASH, None, 1, "DRIVER", "KILLED", 0.2, None),
        (O.UNLINKED_CRASH, 3, 1, "PASSENGER", "KILLED", 0.2, None),
    ]
    got = {tuple(r) for r in O.bac_over_limit_by_licence_state(spark.createDataFrame(rows, person)).collect()}
    assert got == {("TX", 1, 1, 2), (None, 2, 2, 1)}
