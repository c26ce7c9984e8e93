"""The analyses on a small hand-checked fixture, with ANSI mode on and off."""

import pytest

from crashlens.plans import analyses as A
from crashlens.plans import steps as S

from .fixture import fixture_tables
from .helpers import rows_of


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def tables(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield fixture_tables(spark)
    spark.conf.set("spark.sql.ansi.enabled", before)


def rows(df):
    return rows_of(df.collect())


def test_male_fatalities_as_coded_is_always_empty(tables):
    df = A.male_fatalities_as_coded(tables["primary_person"])
    assert df.columns == ["CRASH_COUNT_WITH_GREATER_THAN_TWO_MALES"]
    assert rows(df) == []


def test_male_fatality_crashes_counts_crash_one(tables):
    assert rows(A.male_fatality_crashes(tables["primary_person"])) == [(1,)]


def test_charged_motorcycle_unit_numbers_counts_unit_numbers(tables):
    assert rows(A.charged_motorcycle_unit_numbers(tables["units"], tables["charges"])) == [(1,)]


def test_charged_motorcycles_counts_units_not_charges(tables):
    assert rows(A.charged_motorcycles(tables["units"], tables["charges"])) == [(2,)]


def test_airbag_fatality_makes_drops_repeated_unit_and_keeps_ties(tables):
    df = A.airbag_fatality_makes(tables["primary_person"], tables["units"])
    assert rows(df) == [(1, "FORD"), (1, "KIA")]


def test_licensed_hit_and_run_excludes_unlicensed_and_null(tables):
    assert rows(A.licensed_hit_and_run(tables["units"], tables["primary_person"])) == [(3,)]


def test_top_state_no_female_counts_null_gender_crashes(tables):
    assert rows(A.top_state_no_female(tables["units"], tables["primary_person"])) == [("TX",)]


def test_casualty_makes_3_to_5_sorts_null_sum_last(tables):
    assert rows(A.casualty_makes_3_to_5(tables["units"])) == rows_of([("RAM",), ("HONDA",), ("BMW",)])


def test_makes_by_casualties_top_k_is_ordered(tables):
    got = A.makes_by_casualties_top_k(tables["units"], k=5).orderBy("POSITION").collect()
    assert [(r.POSITION, r.VEH_MAKE_ID, r.CASUALTIES) for r in got] == [
        (1, "FORD", 6),
        (2, "KIA", 5),
        (3, "RAM", 4),
        (4, "HONDA", 3),
        (5, "BMW", 2),
    ]


def test_top_ethnicity_per_body_style_weights_repeated_units(tables):
    expected = [
        ("CAR, 4-DOOR", "E1"),
        ("PICKUP", "E1"),
        ("MOTORCYCLE", "E1"),
        ("MOTORCYCLE", "E2"),
        ("POLICE MOTORCYCLE", "NA"),
    ]
    got = A.top_ethnicity_per_body_style(tables["units"], tables["primary_person"])
    assert rows(got) == rows_of(expected)


def test_alcohol_zips_by_person_counts_people(tables):
    assert rows(A.alcohol_zips_by_person(tables["primary_person"])) == rows_of([(1, "07001"), (2, "75001")])


def test_alcohol_zips_by_crash_counts_crashes(tables):
    got = rows(A.alcohol_zips_by_crash(tables["primary_person"]))
    assert got == rows_of([(1, "75001", 2), (2, "07001", 1)])


def test_insured_high_damage_parses_first_digit_and_never_fails(tables):
    assert rows(A.insured_high_damage(tables["units"], tables["damages"])) == [(2,)]


def test_speeding_makes_multiplies_fan_out(tables):
    got = rows(A.speeding_makes(tables["units"], tables["primary_person"], tables["charges"]))
    assert got == rows_of([(1, "FORD"), (2, "HONDA"), (2, "KIA")])


def test_unit_damage_levels(tables):
    got = S.unit_damage_levels(tables["units"]).where("CRASH_ID = 4").collect()
    assert [(r.DMAG_LEVEL_1, r.DMAG_LEVEL_2, r.TOT_CASLTY_CNT) for r in got] == [(1, 4, None)]


def test_crash_units_left_keeps_crash_without_units(tables):
    got = rows(S.crash_units_left(tables["units"], tables["primary_person"]).where("CRASH_ID = 5"))
    assert got == [(5, None, None)]


def test_genders_per_crash_empty_list_for_all_null(tables):
    got = {r.CRASH_ID: (r.GENDERS, r.HAS_FEMALE) for r in S.genders_per_crash(tables["primary_person"]).collect()}
    assert got[2] == ([], False)
    assert got[3] == (["FEMALE"], True)
    assert got[1] == (["MALE"], False)


def test_units_in_states_empty_list_returns_nothing(tables):
    assert S.units_in_states(tables["units"], []).count() == 0
    assert rows(S.units_in_states(tables["units"], ["NM"])) == [(4, 1, "NM")]


def test_row_order_and_partitioning_change_nothing(tables, spark):
    shuffled = {k: v.repartition(3).orderBy(v.columns[-1]) for k, v in tables.items()}
    a = A.speeding_makes(tables["units"], tables["primary_person"], tables["charges"])
    b = A.speeding_makes(shuffled["units"], shuffled["primary_person"], shuffled["charges"])
    assert rows(a) == rows(b)
