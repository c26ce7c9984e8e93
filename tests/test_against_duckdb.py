"""Every query with a DuckDB statement gives the same rows as that statement.

Runs over the sf0.01 tables and over the odd tables (nulls, repeated rows
and repeated keys).
"""

import os

import pytest

from crashlens import jobs
from crashlens.plans import analyses as A
from crashlens.plans import archive as V
from crashlens.plans import conformed as C
from crashlens.plans import editions as E
from crashlens.plans import outcomes as O
from crashlens.plans import profiles as P
from crashlens.plans import quality as Q
from crashlens.plans import records as H
from crashlens.plans import release as R
from crashlens.plans import steps as S

from .helpers import assert_same_rows, duck

CASES = {
    "male_fatalities_as_coded": (jobs.male_fatalities_as_coded, A.MALE_FATALITIES_AS_CODED_SQL),
    "male_fatality_crashes": (jobs.male_fatality_crashes, A.MALE_FATALITY_CRASHES_SQL),
    "charged_motorcycle_unit_numbers": (jobs.charged_motorcycle_unit_numbers, A.CHARGED_MOTORCYCLE_UNIT_NUMBERS_SQL),
    "charged_motorcycles": (jobs.charged_motorcycles, A.CHARGED_MOTORCYCLES_SQL),
    "airbag_fatality_makes": (jobs.airbag_fatality_makes, A.AIRBAG_FATALITY_MAKES_SQL),
    "licensed_hit_and_run": (jobs.licensed_hit_and_run, A.LICENSED_HIT_AND_RUN_SQL),
    "female_free_crashes": (jobs.female_free_crashes, A.FEMALE_FREE_CRASHES_SQL),
    "top_state_no_female": (jobs.top_state_no_female, A.TOP_STATE_NO_FEMALE_SQL),
    "casualties_per_make": (jobs.casualties_per_make, A.CASUALTIES_PER_MAKE_SQL),
    "casualty_makes_3_to_5": (jobs.casualty_makes_3_to_5, A.CASUALTY_MAKES_3_TO_5_SQL),
    "makes_by_casualties_top_k": (jobs.makes_by_casualties_top_k, A.MAKES_BY_CASUALTIES_TOP_K_SQL),
    "pairs_per_style_ethnicity": (jobs.pairs_per_style_ethnicity, A.PAIRS_PER_STYLE_ETHNICITY_SQL),
    "top_ethnicity_per_body_style": (jobs.top_ethnicity_per_body_style, A.TOP_ETHNICITY_PER_BODY_STYLE_SQL),
    "alcohol_zips_by_person": (jobs.alcohol_zips_by_person, A.ALCOHOL_ZIPS_BY_PERSON_SQL),
    "alcohol_zips_by_crash": (jobs.alcohol_zips_by_crash, A.ALCOHOL_ZIPS_BY_CRASH_SQL),
    "insured_high_damage": (jobs.insured_high_damage, A.INSURED_HIGH_DAMAGE_SQL),
    "top_charge_states": (jobs.top_charge_states, A.TOP_CHARGE_STATES_SQL),
    "top_colours": (jobs.top_colours, A.TOP_COLOURS_SQL),
    "speeding_makes": (jobs.speeding_makes, A.SPEEDING_MAKES_SQL),
    "killed_male_persons": (jobs.killed_male_persons, S.KILLED_MALE_PERSONS_SQL),
    "licensed_persons": (jobs.licensed_persons, S.LICENSED_PERSONS_SQL),
    "unit_damage_levels": (jobs.unit_damage_levels, S.UNIT_DAMAGE_LEVELS_SQL),
    "high_damage_units": (jobs.high_damage_units, S.HIGH_DAMAGE_UNITS_SQL),
    "units_in_states": (jobs.units_in_states, S.UNITS_IN_STATES_SQL),
    "speeding_charge_rows": (jobs.speeding_charge_rows, S.SPEEDING_CHARGE_ROWS_SQL),
    "distinct_units": (jobs.distinct_units, S.DISTINCT_UNITS_SQL),
    "unit_rows_per_make": (jobs.unit_rows_per_make, S.UNIT_ROWS_PER_MAKE_SQL),
    "distinct_crashes_with_units": (jobs.distinct_crashes_with_units, S.DISTINCT_CRASHES_WITH_UNITS_SQL),
    "distinct_unit_keys": (jobs.distinct_unit_keys, S.DISTINCT_UNIT_KEYS_SQL),
    "crashes_per_licence_state": (jobs.crashes_per_licence_state, S.CRASHES_PER_LICENCE_STATE_SQL),
    "genders_per_crash": (jobs.genders_per_crash, S.GENDERS_PER_CRASH_SQL),
    "top_make_per_body_style": (jobs.top_make_per_body_style, S.TOP_MAKE_PER_BODY_STYLE_SQL),
    "person_unit_rows": (jobs.person_unit_rows, S.PERSON_UNIT_ROWS_SQL),
    "person_unit_charge_counts": (jobs.person_unit_charge_counts, S.PERSON_UNIT_CHARGE_COUNTS_SQL),
    "crash_units_left": (jobs.crash_units_left, S.CRASH_UNITS_LEFT_SQL),
    "units_without_damage_record": (jobs.units_without_damage_record, S.UNITS_WITHOUT_DAMAGE_RECORD_SQL),
    "units_in_top_charge_states": (jobs.units_in_top_charge_states, S.UNITS_IN_TOP_CHARGE_STATES_SQL),
    "units_latest_version": (jobs.units_latest_version, C.UNITS_LATEST_VERSION_SQL),
    "unit_summary": (jobs.unit_summary, C.UNIT_SUMMARY_SQL),
    "crash_summary": (jobs.crash_summary, C.CRASH_SUMMARY_SQL),
    "state_casualty_report": (jobs.state_casualty_report, C.STATE_CASUALTY_REPORT_SQL),
    "make_risk_profile": (jobs.make_risk_profile, C.MAKE_RISK_PROFILE_SQL),
    "unit_key_conflicts": (jobs.unit_key_conflicts, Q.UNIT_KEY_CONFLICTS_SQL),
    "orphan_records": (jobs.orphan_records, Q.ORPHAN_RECORDS_SQL),
    "licence_code_profile": (jobs.licence_code_profile, P.LICENCE_CODE_PROFILE_SQL),
    "motorcycle_helmet_outcomes": (jobs.motorcycle_helmet_outcomes, P.MOTORCYCLE_HELMET_OUTCOMES_SQL),
    "crashes_by_hour_and_weekday": (jobs.crashes_by_hour_and_weekday, P.CRASHES_BY_HOUR_AND_WEEKDAY_SQL),
    "reporting_lag_by_state": (jobs.reporting_lag_by_state, P.REPORTING_LAG_BY_STATE_SQL),
    "bac_over_limit_by_licence_state": (jobs.bac_over_limit_by_licence_state, O.BAC_OVER_LIMIT_BY_LICENCE_STATE_SQL),
    "contributing_factor_casualties": (jobs.contributing_factor_casualties, O.CONTRIBUTING_FACTOR_CASUALTIES_SQL),
    "monthly_casualty_trend": (jobs.monthly_casualty_trend, O.MONTHLY_CASUALTY_TREND_SQL),
    "death_count_mismatches": (jobs.death_count_mismatches, O.DEATH_COUNT_MISMATCHES_SQL),
    "collision_partner_outcomes": (jobs.collision_partner_outcomes, O.COLLISION_PARTNER_OUTCOMES_SQL),
    "publish_shared_folders": (jobs.publish_shared_folders, jobs.PUBLISH_SHARED_FOLDERS_SQL),
    "unit_history": (jobs.unit_history, H.UNIT_HISTORY_SQL),
    "standardised_tables": (jobs.standardised_tables, H.STANDARDISED_TABLES_SQL),
    "unit_case_files": (jobs.unit_case_files, H.UNIT_CASE_FILES_SQL),
    "casualty_revisions": (jobs.casualty_revisions, E.CASUALTY_REVISIONS_SQL),
    "column_drift": (jobs.column_drift, Q.COLUMN_DRIFT_SQL),
    "crash_archive": (jobs.crash_archive, V.CRASH_ARCHIVE_SQL),
    "public_person_release": (jobs.public_person_release, R.PUBLIC_PERSONS_SQL),
    "charge_sheets": (jobs.charge_sheets, R.CHARGE_SHEETS_SQL),
    "crash_report": (jobs.crash_report, jobs.CRASH_REPORT_SQL),
    "crash_report_corrected": (jobs.crash_report_corrected, jobs.CRASH_REPORT_CORRECTED_SQL),
    "crash_report_on_latest": (jobs.crash_report_on_latest, jobs.CRASH_REPORT_ON_LATEST_SQL),
    "publish_results": (jobs.publish_results, jobs.PUBLISH_RESULTS_SQL),
    "csv_sink": (jobs.csv_sink, "SELECT * FROM units"),
    "parquet_sink": (jobs.parquet_sink, "SELECT * FROM units"),
    "orc_sink": (jobs.orc_sink, "SELECT * FROM units"),
    "json_sink": (jobs.json_sink, "SELECT * FROM units"),
}


def _folders(root):
    out = [("sf0.01", f"{root}/sf0.01")]
    if os.path.isdir(f"{root}/odd"):
        out.append(("odd", f"{root}/odd"))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, data_root, name, which):
    folders = dict(_folders(data_root))
    if which not in folders:
        pytest.skip(f"no {which} tables")
    folder = folders[which]
    fn, sql = CASES[name]
    df = fn(spark, folder)
    con = duck(folder)
    expected = con.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def test_report_on_latest_matches_corrected_report_on_deduplicated_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("units", "primary_person", "charges", "damages"):
        con.execute(f"CREATE VIEW raw_{t} AS SELECT * FROM '{folder}/{t}.parquet'")
    con.execute(
        "CREATE VIEW units AS SELECT DISTINCT u.* FROM raw_units u JOIN "
        "(SELECT CRASH_ID, UNIT_NBR, max(EXTRACT_TS) AS m FROM raw_units GROUP BY CRASH_ID, UNIT_NBR) l "
        "ON u.CRASH_ID = l.CRASH_ID AND u.UNIT_NBR = l.UNIT_NBR AND u.EXTRACT_TS = l.m"
    )
    for t in ("primary_person", "charges", "damages"):
        con.execute(f"CREATE VIEW {t} AS SELECT DISTINCT * FROM raw_{t}")
    expected = con.sql(jobs.CRASH_REPORT_CORRECTED_SQL).fetchall()
    assert_same_rows(jobs.crash_report_on_latest(spark, folder).collect(), expected)


def test_orphaned_rows_are_the_unmatched_rows_unchanged(spark, data_root):
    from crashlens.sources import read_crash_tables

    folder = f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else f"{data_root}/sf0.01"
    orphans = Q.orphaned_rows(read_crash_tables(spark, folder))
    con = duck(folder)
    for name in Q.UNIT_DETAIL_TABLES:
        expected = con.sql(
            f"SELECT * FROM {name} x WHERE NOT EXISTS (SELECT 1 FROM units u "
            f"WHERE u.CRASH_ID = x.CRASH_ID AND u.UNIT_NBR = x.UNIT_NBR)"
        ).fetchall()
        assert_same_rows(orphans[name].collect(), expected)
    expected = con.sql(
        "SELECT * FROM damages x WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = x.CRASH_ID)"
    ).fetchall()
    assert_same_rows(orphans["damages"].collect(), expected)


def test_conformed_tables_written_together_equal_the_single_queries(spark, data_root, tmp_path):
    from crashlens.sources import read_crash_tables

    folder = f"{data_root}/sf0.01"
    tables = read_crash_tables(spark, folder, ("units", "primary_person", "charges", "damages"))
    counts = {r.table_name: r.row_count for r in C.build_conformed_tables(spark, tables, str(tmp_path)).collect()}
    con = duck(folder)
    expected_counts = {r[0]: r[1] for r in con.sql(C.CONFORMED_TABLES_SQL).fetchall()}
    assert counts == expected_counts
    for name, sql in (
        ("units_latest", C.UNITS_LATEST_VERSION_SQL),
        ("unit_summary", C.UNIT_SUMMARY_SQL),
        ("crash_summary", C.CRASH_SUMMARY_SQL),
        ("make_risk_profile", C.MAKE_RISK_PROFILE_SQL),
        ("state_casualty_report", C.STATE_CASUALTY_REPORT_SQL),
    ):
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}").collect(), con.sql(sql).fetchall())
