"""Ready-to-run jobs over a folder of crash tables.

Every function here takes a session and a folder holding the tables as
``<folder>/<table>.parquet`` and returns the job's result as a DataFrame.
Jobs that write (sinks, reports, conformed tables) write below the shared
folder the session names for checkpoints (see
:func:`crashlens.session.work_path`), each run into a fresh folder, and
return what they wrote, read back.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import analyses as A
from crashlens.plans import approx as X
from crashlens.plans import archive as V
from crashlens.plans import conformed as C
from crashlens.plans import editions as E
from crashlens.plans import odds
from crashlens.plans import outcomes as O
from crashlens.plans import profiles as P
from crashlens.plans import quality as Q
from crashlens.plans import records as H
from crashlens.plans import release as L
from crashlens.plans import report as R
from crashlens.plans import steps as S
from crashlens.schemas import TABLES, UNIT_KEY, UNITS
from crashlens.session import work_path
from crashlens.sinks import read_written, write_table
from crashlens.sources import read_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _units(spark, folder):
    return _t(spark, folder, "units")


def _persons(spark, folder):
    return _t(spark, folder, "primary_person")


def _charges(spark, folder):
    return _t(spark, folder, "charges")


def _damages(spark, folder):
    return _t(spark, folder, "damages")


# -- the ten analyses and their corrected variants -------------------------

def male_fatalities_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    return A.male_fatalities_as_coded(_persons(spark, folder))


def male_fatality_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.male_fatality_crashes(_persons(spark, folder))


def charged_motorcycle_unit_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return A.charged_motorcycle_unit_numbers(_units(spark, folder), _charges(spark, folder))


def charged_motorcycles(spark: SparkSession, folder: str) -> DataFrame:
    return A.charged_motorcycles(_units(spark, folder), _charges(spark, folder))


def airbag_fatality_makes(spark: SparkSession, folder: str) -> DataFrame:
    return A.airbag_fatality_makes(_persons(spark, folder), _units(spark, folder))


def licensed_hit_and_run(spark: SparkSession, folder: str) -> DataFrame:
    return A.licensed_hit_and_run(_units(spark, folder), _persons(spark, folder))


def female_free_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.female_free_crashes(_persons(spark, folder))


def top_state_no_female(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_state_no_female(_units(spark, folder), _persons(spark, folder))


def casualties_per_make(spark: SparkSession, folder: str) -> DataFrame:
    return A.casualties_per_make(_units(spark, folder))


def casualty_makes_3_to_5(spark: SparkSession, folder: str) -> DataFrame:
    return A.casualty_makes_3_to_5(_units(spark, folder))


def makes_by_casualties_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return A.makes_by_casualties_top_k(_units(spark, folder), k=5)


def pairs_per_style_ethnicity(spark: SparkSession, folder: str) -> DataFrame:
    return A.pairs_per_style_ethnicity(_units(spark, folder), _persons(spark, folder))


def top_ethnicity_per_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_ethnicity_per_body_style(_units(spark, folder), _persons(spark, folder))


def alcohol_zips_by_person(spark: SparkSession, folder: str) -> DataFrame:
    return A.alcohol_zips_by_person(_persons(spark, folder))


def alcohol_zips_by_crash(spark: SparkSession, folder: str) -> DataFrame:
    return A.alcohol_zips_by_crash(_persons(spark, folder))


def insured_high_damage(spark: SparkSession, folder: str) -> DataFrame:
    return A.insured_high_damage(_units(spark, folder), _damages(spark, folder))


def top_charge_states(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_charge_states(_units(spark, folder), _charges(spark, folder))


def top_colours(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_colours(_units(spark, folder))


def speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    return A.speeding_makes(_units(spark, folder), _persons(spark, folder), _charges(spark, folder))


# -- steps -------------------------------------------------------------------

def killed_male_persons(spark: SparkSession, folder: str) -> DataFrame:
    return S.killed_male_persons(_persons(spark, folder))


def licensed_persons(spark: SparkSession, folder: str) -> DataFrame:
    return S.licensed_persons(_persons(spark, folder))


def unit_damage_levels(spark: SparkSession, folder: str) -> DataFrame:
    return S.unit_damage_levels(_units(spark, folder))


def high_damage_units(spark: SparkSession, folder: str) -> DataFrame:
    return S.high_damage_units(_units(spark, folder))


def units_in_states(spark: SparkSession, folder: str) -> DataFrame:
    return S.units_in_states(_units(spark, folder))


def speeding_charge_rows(spark: SparkSession, folder: str) -> DataFrame:
    return S.speeding_charge_rows(_charges(spark, folder))


def distinct_units(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_units(_units(spark, folder))


def unit_rows_per_make(spark: SparkSession, folder: str) -> DataFrame:
    return S.unit_rows_per_make(_units(spark, folder))


def distinct_crashes_with_units(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_crashes_with_units(_units(spark, folder))


def distinct_unit_keys(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_unit_keys(_units(spark, folder), _persons(spark, folder), _charges(spark, folder))


def crashes_per_licence_state(spark: SparkSession, folder: str) -> DataFrame:
    return S.crashes_per_licence_state(_units(spark, folder))


def genders_per_crash(spark: SparkSession, folder: str) -> DataFrame:
    return S.genders_per_crash(_persons(spark, folder))


def top_make_per_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return S.top_make_per_body_style(_units(spark, folder))


def person_unit_rows(spark: SparkSession, folder: str) -> DataFrame:
    return S.person_unit_rows(_units(spark, folder), _persons(spark, folder))


def person_unit_charge_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.person_unit_charge_counts(_units(spark, folder), _persons(spark, folder), _charges(spark, folder))


def crash_units_left(spark: SparkSession, folder: str) -> DataFrame:
    return S.crash_units_left(_units(spark, folder), _persons(spark, folder))


def units_without_damage_record(spark: SparkSession, folder: str) -> DataFrame:
    return S.units_without_damage_record(_units(spark, folder), _damages(spark, folder))


def units_in_top_charge_states(spark: SparkSession, folder: str) -> DataFrame:
    return S.units_in_top_charge_states(_units(spark, folder), _charges(spark, folder))


# -- approximate counts ------------------------------------------------------

def approx_crashes_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_crashes_per_state(_units(spark, folder))


def approx_hit_and_run_units(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_hit_and_run_units(_units(spark, folder), _persons(spark, folder))


def approx_charged_motorcycles(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_charged_motorcycles(_units(spark, folder), _charges(spark, folder))


# -- profiles of licence codes, helmets and crash times ----------------------

def licence_code_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.licence_code_profile(_t(spark, folder, "endorse"), _t(spark, folder, "restricts"), _persons(spark, folder))


def motorcycle_helmet_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return P.motorcycle_helmet_outcomes(_persons(spark, folder))


def crashes_by_hour_and_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return P.crashes_by_hour_and_weekday(_units(spark, folder))


def reporting_lag_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return P.reporting_lag_by_state(_units(spark, folder))


# -- casualty outcomes ---------------------------------------------------------

def bac_over_limit_by_licence_state(spark: SparkSession, folder: str) -> DataFrame:
    return O.bac_over_limit_by_licence_state(_persons(spark, folder))


def contributing_factor_casualties(spark: SparkSession, folder: str) -> DataFrame:
    return O.contributing_factor_casualties(_units(spark, folder))


def monthly_casualty_trend(spark: SparkSession, folder: str) -> DataFrame:
    return O.monthly_casualty_trend(_units(spark, folder))


def death_count_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return O.death_count_mismatches(_units(spark, folder), _persons(spark, folder))


def collision_partner_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return O.collision_partner_outcomes(_units(spark, folder))


# -- conformed tables and quality checks ------------------------------------

def _write_keyed(spark: SparkSession, df: DataFrame, name: str, key: list[str]) -> DataFrame:
    """Write ``df`` as Parquet clustered by ``key`` and return it read back."""
    path = work_path(spark, name)
    write_table(df.sortWithinPartitions(*key), path, "parquet")
    return spark.read.parquet(path)


def units_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    return _write_keyed(spark, C.units_latest_version(_units(spark, folder)), "units_latest", UNIT_KEY)


def unit_summary(spark: SparkSession, folder: str) -> DataFrame:
    df = C.unit_summary(
        _units(spark, folder), _persons(spark, folder), _charges(spark, folder), _damages(spark, folder)
    )
    return _write_keyed(spark, df, "unit_summary", UNIT_KEY)


def crash_summary(spark: SparkSession, folder: str) -> DataFrame:
    df = C.crash_summary(
        _units(spark, folder), _persons(spark, folder), _charges(spark, folder), _damages(spark, folder)
    )
    return _write_keyed(spark, df, "crash_summary", ["CRASH_ID"])


def state_casualty_report(spark: SparkSession, folder: str) -> DataFrame:
    return C.state_casualty_report(_units(spark, folder))


def make_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    return C.make_risk_profile(_units(spark, folder), _persons(spark, folder), _charges(spark, folder))


def conformed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build all conformed tables in one job, computing latest versions once."""
    tables = {t: _t(spark, folder, t) for t in ("units", "primary_person", "charges", "damages")}
    return C.build_conformed_tables(spark, tables, work_path(spark, "conformed"))


def unit_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unit_key_conflicts(_units(spark, folder))


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write orphaned rows to one quarantine table per source, then count them.

    The five quarantine tables are written by concurrent jobs, and the
    counts are read from what was written.
    """
    tables = {name: _t(spark, folder, name) for name in ("units", *Q.UNIT_DETAIL_TABLES, "damages")}
    base = work_path(spark, "orphans")

    def quarantine(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, rows = item
        path = f"{base}/{name}"
        write_table(rows, path, "parquet")
        return name, spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=5) as pool:
        quarantined = dict(pool.map(quarantine, Q.orphaned_rows(tables).items()))
    return Q.orphan_counts(quarantined)


# -- sinks and the report job ------------------------------------------------

def _round_trip(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    path = work_path(spark, f"units_{fmt}")
    write_table(_units(spark, folder), path, fmt)
    return read_written(spark, path, fmt, UNITS)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    return _round_trip(spark, folder, "csv")


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    return _round_trip(spark, folder, "parquet")


def orc_sink(spark: SparkSession, folder: str) -> DataFrame:
    return _round_trip(spark, folder, "orc")


def json_sink(spark: SparkSession, folder: str) -> DataFrame:
    return _round_trip(spark, folder, "json")


def default_report_config(folder: str, output_dir: str) -> dict:
    """A report configuration over ``<folder>/<table>.parquet``: all ten outputs as CSV."""
    sources = {name: {"path": f"{folder.rstrip('/')}/{name}.parquet", "format": "parquet"} for name in R.REPORT_TABLES}
    targets: dict[str, object] = {"output_dir": output_dir}
    for n in range(1, 11):
        targets[f"output_{n}"] = {"format": "csv", "file_name": f"output_{n}"}
    return {"data_sources": sources, "data_targets": targets}


def _report_counts_sql(analysis_sql: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS output_name, 'csv' AS format, "
        f"CAST((SELECT count(*) FROM ({sql.strip()})) AS BIGINT) AS row_count"
        for name, sql in analysis_sql.items()
    )


AS_CODED_ANSWERS_SQL = {
    "output_1": A.MALE_FATALITIES_AS_CODED_SQL,
    "output_2": A.CHARGED_MOTORCYCLE_UNIT_NUMBERS_SQL,
    "output_3": A.AIRBAG_FATALITY_MAKES_SQL,
    "output_4": A.LICENSED_HIT_AND_RUN_SQL,
    "output_5": A.TOP_STATE_NO_FEMALE_SQL,
    "output_6": A.CASUALTY_MAKES_3_TO_5_SQL,
    "output_7": A.TOP_ETHNICITY_PER_BODY_STYLE_SQL,
    "output_8": A.ALCOHOL_ZIPS_BY_PERSON_SQL,
    "output_9": A.INSURED_HIGH_DAMAGE_SQL,
    "output_10": A.SPEEDING_MAKES_SQL,
}
CORRECTED_ANSWERS_SQL = {
    **AS_CODED_ANSWERS_SQL,
    "output_1": A.MALE_FATALITY_CRASHES_SQL,
    "output_2": A.CHARGED_MOTORCYCLES_SQL,
    "output_8": A.ALCOHOL_ZIPS_BY_CRASH_SQL,
}

# Rows each output of the default report configuration holds (all CSV).
CRASH_REPORT_SQL = _report_counts_sql(AS_CODED_ANSWERS_SQL)
CRASH_REPORT_CORRECTED_SQL = _report_counts_sql(CORRECTED_ANSWERS_SQL)

# The corrected report's row counts over de-duplicated inputs: the tables'
# names are bound to their latest versions and distinct rows.
CRASH_REPORT_ON_LATEST_SQL = f"""
WITH units AS (
  SELECT DISTINCT u.* FROM units u
  JOIN (SELECT CRASH_ID, UNIT_NBR, max(EXTRACT_TS) AS m FROM units GROUP BY CRASH_ID, UNIT_NBR) l
    ON u.CRASH_ID = l.CRASH_ID AND u.UNIT_NBR = l.UNIT_NBR AND u.EXTRACT_TS = l.m),
primary_person AS (SELECT DISTINCT * FROM primary_person),
charges AS (SELECT DISTINCT * FROM charges),
damages AS (SELECT DISTINCT * FROM damages)
{CRASH_REPORT_CORRECTED_SQL}
"""


def crash_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.crash_report(spark, default_report_config(folder, work_path(spark, "report")))


def crash_report_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return R.crash_report(spark, default_report_config(folder, work_path(spark, "report")), corrected=True)


def crash_report_on_latest(spark: SparkSession, folder: str) -> DataFrame:
    config = default_report_config(folder, work_path(spark, "report"))
    return R.crash_report_on_latest(spark, config, work_path(spark, "deduplicated"))


# Rows publish_results writes: each whole table, in the format configured for it.
PUBLISH_RESULTS_SQL = """
SELECT 'output_1' AS output_name, 'csv' AS format, CAST(count(*) AS BIGINT) AS row_count FROM units
UNION ALL SELECT 'output_2', 'parquet', CAST(count(*) AS BIGINT) FROM primary_person
UNION ALL SELECT 'output_3', 'orc', CAST(count(*) AS BIGINT) FROM charges
UNION ALL SELECT 'output_4', 'json', CAST(count(*) AS BIGINT) FROM damages
"""


def publish_results(spark: SparkSession, folder: str) -> DataFrame:
    """Publish four whole tables, one per format, plus a target naming no result."""
    from crashlens.sinks import publish

    results = {
        "output_1": _units(spark, folder),
        "output_2": _persons(spark, folder),
        "output_3": _charges(spark, folder),
        "output_4": _damages(spark, folder),
    }
    targets = {
        "output_dir": work_path(spark, "published"),
        "output_1": {"format": "csv", "file_name": "units"},
        "output_2": {"format": "parquet", "file_name": "primary_person"},
        "output_3": {"format": "orc", "file_name": "charges"},
        "output_4": {"format": "json", "file_name": "damages"},
        "output_9": {"format": "csv", "file_name": "unused"},
    }
    return publish(spark, results, targets)


# What is left in each folder of publish_shared_folders.
PUBLISH_SHARED_FOLDERS_SQL = """
SELECT 'vehicles' AS folder_name, 'output_1' AS output_name, 'parquet' AS format, CAST(count(*) AS BIGINT) AS row_count FROM units
UNION ALL SELECT 'details', 'output_3', 'csv', CAST(count(*) AS BIGINT) FROM charges
"""


def publish_shared_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish three tables, two of them to one folder, and count what each folder holds.

    The later of two results that share a folder remains.  Entries that name
    no result are skipped with a warning.
    """
    from crashlens.sinks import publish, validate_targets
    from crashlens.sinks.writers import published_counts

    results = {"output_1": _units(spark, folder), "output_2": _persons(spark, folder), "output_3": _charges(spark, folder)}
    targets = {
        "output_dir": work_path(spark, "published"),
        "note": "monthly",
        "output_1": {"format": "parquet", "file_name": "vehicles"},
        "output_2": {"format": "json", "file_name": "details"},
        "output_3": {"format": "csv", "file_name": "details"},
        "output_11": {"format": "avro"},
    }
    publish(spark, results, targets)
    folders = [(t.path.rsplit("/", 1)[1], t.output_name) for t in validate_targets(targets, results)]
    names = spark.createDataFrame(folders, "folder_name string, output_name string")
    return names.join(published_counts(spark, targets, results), "output_name").select("folder_name", "output_name", "format", "row_count")


# -- whole records ----------------------------------------------------------

def unit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of every unit record as a table."""
    history, path = H.unit_history(_units(spark, folder)), work_path(spark, "unit_history")
    write_table(history, path, "parquet")
    return read_written(spark, path, "parquet", history.schema)


def standardised_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write all six tables with uniform labels and report how each label was mapped."""
    names = ("units", "primary_person", "charges", "damages", "endorse", "restricts")
    return H.standardise_tables(spark, {name: _t(spark, folder, name) for name in names}, work_path(spark, "standardised"))


def unit_case_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write one nested case file per unit as JSON Lines."""
    tables = (_t(spark, folder, name) for name in ("units", "primary_person", "charges", "endorse", "restricts"))
    files, path = H.unit_case_files(*tables), work_path(spark, "case_files")
    write_table(files, path, "json")
    return read_written(spark, path, "json", files.schema)


# -- looking back and passing on --------------------------------------------

def casualty_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return E.casualty_revisions(_units(spark, folder))


def report_changes(spark: SparkSession, folder: str, former: date = date(2024, 1, 1), new: date = date(2025, 1, 1)) -> DataFrame:
    """Write the list of answers that appeared or vanished between two editions of the report."""
    tables = {name: _t(spark, folder, name) for name in ("units", "primary_person", "charges", "damages")}
    days = sorted({former, new})
    staged = E.stage_editions(tables, days, work_path(spark, "editions"))
    changes, path = E.result_changes(*(E.report_edition(staged, days.index(day)) for day in (former, new))), work_path(spark, "report_changes")
    write_table(changes, path, "parquet")
    return read_written(spark, path, "parquet", changes.schema)


def column_drift(spark: SparkSession, folder: str) -> DataFrame:
    return Q.column_drift({name: _t(spark, folder, name) for name in TABLES})


def crash_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Store all six tables by month of the crash and list what each month holds."""
    return V.archive_tables(spark, {name: _t(spark, folder, name) for name in TABLES}, work_path(spark, "archive"))


def public_person_release(spark: SparkSession, folder: str) -> DataFrame:
    """Write the person records fit for release and log how many rows were withheld."""
    released, withheld = L.public_persons(_persons(spark, folder))
    path = work_path(spark, "public_persons")
    log.warning("%d person rows released, %d withheld", write_table(released, path, "parquet"), withheld.count())
    return read_written(spark, path, "parquet", released.schema)


def charge_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Write one charge sheet per charged person as CSV."""
    sheets, path = L.charge_sheets(_charges(spark, folder)), work_path(spark, "charge_sheets")
    write_table(sheets, path, "csv")
    return read_written(spark, path, "csv", sheets.schema)


def death_odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return odds.death_odds_ratios(_persons(spark, folder))
