"""Random small crash tables: every analysis agrees with its DuckDB statement.

Hypothesis draws tables from tiny value domains, so repeated rows,
repeated keys, NULL keys and labels, near-miss labels and ties at the rank
cut-offs all turn up.  All rows are made up by the generator.
"""

import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens import jobs
from crashlens.plans import analyses as A
from crashlens.plans import conformed as C
from crashlens.plans import steps as S
from crashlens.schemas import CHARGES, DAMAGES, PRIMARY_PERSON, UNITS

from .helpers import assert_same_rows, duck

UTC = datetime.timezone.utc


def maybe(values):
    return st.one_of(st.none(), st.sampled_from(values))


crash = st.integers(1, 6)
unit_nbr = st.one_of(st.none(), st.integers(1, 3))
ts = st.sampled_from([datetime.datetime(2023, 1, d, 2, tzinfo=UTC) for d in (1, 2, 3)])

unit_row = st.fixed_dictionaries(
    {
        "CRASH_ID": crash,
        "UNIT_NBR": st.integers(1, 3),
        "VEH_HNR_FL": maybe(["Y", "N", "y"]),
        "VEH_LIC_STATE_ID": maybe(["TX", "OK", "tx", "NA"]),
        "VEH_COLOR_ID": maybe(["RED", "BLK", "99"]),
        "VEH_MAKE_ID": maybe(["FORD", "KIA", "FORD ", "NA"]),
        "VEH_BODY_STYL_ID": maybe(["MOTORCYCLE", "POLICE MOTORCYCLE", "PICKUP"]),
        "FIN_RESP_TYPE_ID": maybe(["INSURANCE", "NO INSURANCE", "NA"]),
        "VEH_DMAG_SCL_1_ID": maybe(["DAMAGED 5", "DAMAGED 10", "NA", "NO DAMAGE", "DAMAGED 7 HIGHEST"]),
        "VEH_DMAG_SCL_2_ID": maybe(["DAMAGED 6", "DAMAGED 1", "INVALID VALUE"]),
        "TOT_INJRY_CNT": st.one_of(st.none(), st.integers(0, 3)),
        "DEATH_CNT": st.one_of(st.none(), st.integers(0, 2)),
        "EXTRACT_TS": ts,
    }
)
person_row = st.fixed_dictionaries(
    {
        "CRASH_ID": crash,
        "UNIT_NBR": unit_nbr,
        "PRSN_NBR": st.integers(1, 2),
        "PRSN_TYPE_ID": maybe(["DRIVER", "PASSENGER"]),
        "PRSN_INJRY_SEV_ID": maybe(["KILLED", "NOT INJURED"]),
        "PRSN_GNDR_ID": maybe(["MALE", "FEMALE", "Female", "UNKNOWN"]),
        "PRSN_AIRBAG_ID": maybe(["NOT DEPLOYED", "DEPLOYED"]),
        "PRSN_ETHNICITY_ID": maybe(["E1", "E2"]),
        "PRSN_ALC_RSLT_ID": maybe(["Positive", "POSITIVE", "Negative"]),
        "DRVR_LIC_CLS_ID": maybe(["CLASS C", "UNLICENSED", "UNKNOWN", "NA", "class c"]),
        "DRVR_ZIP": maybe(["07001", "7001", "75001"]),
        "EXTRACT_TS": ts,
    }
)
charge_row = st.fixed_dictionaries(
    {
        "CRASH_ID": st.one_of(st.none(), crash),
        "UNIT_NBR": unit_nbr,
        "CHARGE": maybe(["SPEEDING", "speeding", "FAIL TO CONTROL SPEED", "NO HELMET"]),
        "EXTRACT_TS": ts,
    }
)
damage_row = st.fixed_dictionaries({"CRASH_ID": crash})


def _frame(spark, rows, schema):
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _units_consistent(rows):
    """Rows equal in key and extract time are copies, as the extracts promise."""
    first = {}
    return [first.setdefault((r["CRASH_ID"], r["UNIT_NBR"], r["EXTRACT_TS"]), r) for r in rows]


CASES = {
    "airbag_fatality_makes": (jobs.airbag_fatality_makes, A.AIRBAG_FATALITY_MAKES_SQL),
    "male_fatality_crashes": (jobs.male_fatality_crashes, A.MALE_FATALITY_CRASHES_SQL),
    "charged_motorcycle_unit_numbers": (jobs.charged_motorcycle_unit_numbers, A.CHARGED_MOTORCYCLE_UNIT_NUMBERS_SQL),
    "charged_motorcycles": (jobs.charged_motorcycles, A.CHARGED_MOTORCYCLES_SQL),
    "licensed_hit_and_run": (jobs.licensed_hit_and_run, A.LICENSED_HIT_AND_RUN_SQL),
    "top_state_no_female": (jobs.top_state_no_female, A.TOP_STATE_NO_FEMALE_SQL),
    "casualty_makes_3_to_5": (jobs.casualty_makes_3_to_5, A.CASUALTY_MAKES_3_TO_5_SQL),
    "top_ethnicity_per_body_style": (jobs.top_ethnicity_per_body_style, A.TOP_ETHNICITY_PER_BODY_STYLE_SQL),
    "alcohol_zips_by_person": (jobs.alcohol_zips_by_person, A.ALCOHOL_ZIPS_BY_PERSON_SQL),
    "alcohol_zips_by_crash": (jobs.alcohol_zips_by_crash, A.ALCOHOL_ZIPS_BY_CRASH_SQL),
    "insured_high_damage": (jobs.insured_high_damage, A.INSURED_HIGH_DAMAGE_SQL),
    "speeding_makes": (jobs.speeding_makes, A.SPEEDING_MAKES_SQL),
    "crash_units_left": (jobs.crash_units_left, S.CRASH_UNITS_LEFT_SQL),
    "crash_summary_unwritten": (
        lambda spark, folder: C.crash_summary(*(jobs._t(spark, folder, t) for t in ("units", "primary_person", "charges", "damages"))),
        C.CRASH_SUMMARY_SQL,
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("random")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    units=st.lists(unit_row, max_size=14),
    persons=st.lists(person_row, max_size=14),
    charges=st.lists(charge_row, max_size=10),
    damages=st.lists(damage_row, max_size=3),
)
def test_analyses_agree_with_duckdb_on_random_tables(spark, folder, units, persons, charges, damages):
    base = str(folder)
    for name, rows, schema in (
        ("units", _units_consistent(units), UNITS),
        ("primary_person", persons, PRIMARY_PERSON),
        ("charges", charges, CHARGES),
        ("damages", damages, DAMAGES),
    ):
        _frame(spark, rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    for extra in ("endorse", "restricts"):
        spark.createDataFrame([], "CRASH_ID long, UNIT_NBR int").write.mode("overwrite").parquet(f"{base}/{extra}.parquet")
    con = duck(base)
    for name, (fn, sql) in CASES.items():
        got = fn(spark, base).collect()
        try:
            assert_same_rows(got, con.sql(sql).fetchall())
        except AssertionError as exc:
            raise AssertionError(f"{name}: {exc}") from None


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(unit_row, min_size=1, max_size=16),
    cuts=st.lists(st.integers(0, 16), max_size=4),
    replay=st.booleans(),
)
def test_merge_equals_latest_versions_for_any_batching(spark, tmp_path_factory, rows, cuts, replay):
    from crashlens.operators import latest_versions
    from crashlens.schemas import UNIT_KEY
    from crashlens.streaming.ingest import current_units, merge_batch_into_current

    table = str(tmp_path_factory.mktemp("merge"))
    rows = _units_consistent(rows)
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    for batch_id, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        batch = _frame(spark, rows[lo:hi], UNITS)
        merge_batch_into_current(spark, batch, table, batch_id)
        if replay:
            merge_batch_into_current(spark, batch, table, batch_id)
    expected = latest_versions(_frame(spark, rows, UNITS), UNIT_KEY, "EXTRACT_TS")
    assert_same_rows(current_units(spark, table).collect(), expected.collect())
