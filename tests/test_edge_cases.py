"""Empty inputs, NULL groups winning, ties at cut-offs, and the command line."""

import json
import os
import subprocess
import sys

import pytest

from crashlens.plans import analyses as A
from crashlens.plans import steps as S

from .fixture import CHARGES_COLS, DAMAGES_COLS, PERSONS_COLS, UNITS_COLS
from .helpers import rows_of

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _empty(spark):
    return (
        spark.createDataFrame([], UNITS_COLS),
        spark.createDataFrame([], PERSONS_COLS),
        spark.createDataFrame([], CHARGES_COLS),
        spark.createDataFrame([], DAMAGES_COLS),
    )


def test_empty_tables_give_zero_counts_and_no_ranked_rows(spark):
    u, p, c, d = _empty(spark)
    assert A.male_fatality_crashes(p).collect()[0][0] == 0
    assert A.charged_motorcycle_unit_numbers(u, c).collect()[0][0] == 0
    assert A.charged_motorcycles(u, c).collect()[0][0] == 0
    assert A.licensed_hit_and_run(u, p).collect()[0][0] == 0
    assert A.insured_high_damage(u, d).collect()[0][0] == 0
    assert A.top_state_no_female(u, p).collect() == []
    assert A.speeding_makes(u, p, c).collect() == []
    assert A.casualty_makes_3_to_5(u).collect() == []
    assert A.airbag_fatality_makes(p, u).collect() == []
    assert S.crash_units_left(u, p).collect() == []


def test_null_state_can_win_and_ties_go_to_smallest_state(spark):
    # Made-up rows: crash 10 has no units (NULL state), crashes 11 and 12 tie
    # their states, and crash 13 has a female so it does not qualify.
    units = spark.createDataFrame(
        [
            (11, 1, None, "M", None, "ZZ", "N", 1, 0, None, None, None),
            (12, 1, None, "M", None, "AA", "N", 1, 0, None, None, None),
            (13, 1, None, "M", None, "AA", "N", 1, 0, None, None, None),
        ],
        UNITS_COLS,
    )
    persons = spark.createDataFrame(
        [
            (10, 1, 1, "DRIVER", None, "MALE", None, None, None, None, None),
            (14, 1, 1, "DRIVER", None, None, None, None, None, None, None),
            (11, 1, 1, "DRIVER", None, "MALE", None, None, None, None, None),
            (12, 1, 1, "DRIVER", None, "Female", None, None, None, None, None),
            (13, 1, 1, "DRIVER", None, "FEMALE", None, None, None, None, None),
        ],
        PERSONS_COLS,
    )
    assert A.top_state_no_female(units, persons).collect()[0][0] is None
    more = units.unionByName(
        spark.createDataFrame([(10, 1, None, "M", None, "AA", "N", 1, 0, None, None, None)], UNITS_COLS)
    ).unionByName(spark.createDataFrame([(14, 1, None, "M", None, "ZZ", "N", 1, 0, None, None, None)], UNITS_COLS))
    assert A.top_state_no_female(more, persons).collect()[0][0] == "AA"


def test_positions_break_ties_by_make(spark):
    # Made-up units: four makes with equal casualties and one with NULL make.
    rows = [(i, 1, None, make, None, None, None, 2, 0, None, None, None) for i, make in enumerate(["D", "B", "C", "A"])]
    rows.append((9, 1, None, None, None, None, None, 2, 0, None, None, None))
    units = spark.createDataFrame(rows, UNITS_COLS)
    assert rows_of(A.casualty_makes_3_to_5(units).collect()) == rows_of([("C",), ("D",), (None,)])


def test_ranks_keep_ties_past_the_cut_off(spark):
    rows = [(i, 1, None, f"M{i % 7}", None, None, None, 1, 0, None, None, None) for i in range(70)]
    persons = [(i, 1, 1, "DRIVER", "KILLED", "MALE", "NOT DEPLOYED", None, None, None, None) for i in range(70)]
    got = A.airbag_fatality_makes(
        spark.createDataFrame(persons, PERSONS_COLS), spark.createDataFrame(rows, UNITS_COLS)
    ).collect()
    assert len(got) == 7 and {r.RANK for r in got} == {1}


def _run_cli(tmp_path, config):
    path = tmp_path / "config.json"
    path.write_text(json.dumps(config))
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run(
        [sys.executable, "-m", "crashlens.plans.report", str(path)],
        capture_output=True,
        text=True,
        env=env,
        timeout=300,
    )


def test_command_line_fails_visibly_on_a_bad_configuration(tmp_path):
    sources = {"units": "/nowhere/units.csv"}
    bad_format = {"output_dir": str(tmp_path / "out"), "output_1": {"format": "CSV", "file_name": "o"}}
    result = _run_cli(tmp_path, {"data_sources": sources, "data_targets": bad_format})
    assert result.returncode != 0 and "unsupported format" in result.stderr
    no_dir = {"output_1": {"format": "csv", "file_name": "o"}}
    assert _run_cli(tmp_path, {"data_sources": sources, "data_targets": no_dir}).returncode != 0
    assert not (tmp_path / "out").exists()


def test_command_line_publishes_the_report(tmp_path, data_root):
    folder = f"{data_root}/sf0.001"
    sources = {t: {"path": f"{folder}/{t}.parquet", "format": "parquet"} for t in ("units", "primary_person", "charges", "damages")}
    targets = {"output_dir": str(tmp_path / "out"), "output_3": {"format": "json", "file_name": "three"}}
    result = _run_cli(tmp_path, {"data_sources": sources, "data_targets": targets})
    assert result.returncode == 0, result.stderr[-2000:]
    assert result.stdout.strip().startswith("output_3\tjson\t")
    parts = [f for f in os.listdir(tmp_path / "out" / "three") if f.startswith("part-")]
    assert len(parts) == 1


def test_hot_unit_key_counts_fan_out_without_materialising_it(spark):
    # Made-up hot key: one unit key with 400 rows in each of units, persons
    # and charges, i.e. 160 000 unit-person pairs and 64 000 000 triples.
    n = 400
    hot_units = spark.range(n).selectExpr(
        "CAST(7 AS BIGINT) AS CRASH_ID", "1 AS UNIT_NBR", "'PICKUP' AS VEH_BODY_STYL_ID", "'HOT' AS VEH_MAKE_ID",
        "'RED' AS VEH_COLOR_ID", "'TX' AS VEH_LIC_STATE_ID", "'N' AS VEH_HNR_FL", "1 AS TOT_INJRY_CNT",
        "0 AS DEATH_CNT", "CAST(NULL AS STRING) AS FIN_RESP_TYPE_ID", "CAST(NULL AS STRING) AS VEH_DMAG_SCL_1_ID",
        "CAST(NULL AS STRING) AS VEH_DMAG_SCL_2_ID",
    )
    other_units = spark.createDataFrame(
        [(8, 1, "VAN", "COLD", "RED", "TX", "N", 0, 0, None, None, None)], UNITS_COLS
    )
    hot_persons = spark.range(n).selectExpr(
        "CAST(7 AS BIGINT) AS CRASH_ID", "1 AS UNIT_NBR", "CAST(id AS INT) AS PRSN_NBR", "'DRIVER' AS PRSN_TYPE_ID",
        "'NOT INJURED' AS PRSN_INJRY_SEV_ID", "'MALE' AS PRSN_GNDR_ID", "'NA' AS PRSN_AIRBAG_ID",
        "'E1' AS PRSN_ETHNICITY_ID", "'Negative' AS PRSN_ALC_RSLT_ID", "'CLASS C' AS DRVR_LIC_CLS_ID",
        "'07001' AS DRVR_ZIP",
    )
    other_persons = spark.createDataFrame(
        [(8, 1, 1, "DRIVER", "NOT INJURED", "MALE", "NA", "E2", "Negative", "CLASS C", "07002")], PERSONS_COLS
    )
    hot_charges = spark.range(n).selectExpr("CAST(7 AS BIGINT) AS CRASH_ID", "1 AS UNIT_NBR", "'SPEEDING' AS CHARGE")
    other_charges = spark.createDataFrame([(8, 1, "SPEEDING")], CHARGES_COLS)
    units = hot_units.unionByName(other_units)
    persons = hot_persons.unionByName(other_persons)
    charges = hot_charges.unionByName(other_charges)

    pairs = {(r.VEH_BODY_STYL_ID, r.PRSN_ETHNICITY_ID): r.PAIR_COUNT for r in A.pairs_per_style_ethnicity(units, persons).collect()}
    assert pairs == {("PICKUP", "E1"): n * n, ("VAN", "E2"): 1}
    states = A.top_charge_states(units, charges).collect()
    assert [(r.VEH_LIC_STATE_ID, r.OFFENCE_COUNT, r.RANK) for r in states] == [("TX", n * n + 1, 1)]
    makes = A.speeding_makes(units, persons, charges).orderBy("RANK").collect()
    assert [(r.RANK, r.VEH_MAKE_ID) for r in makes] == [(1, "HOT"), (2, "COLD")]


def test_report_runs_on_extracts_without_the_timestamp_columns(spark, data_root, tmp_path):
    from crashlens.plans.report import crash_report
    from crashlens.sinks import write_table

    folder = f"{data_root}/sf0.001"
    sources = {}
    for t in ("units", "primary_person", "charges", "damages"):
        df = spark.read.parquet(f"{folder}/{t}.parquet")
        df = df.drop(*[c for c in ("CRASH_TS", "EXTRACT_TS") if c in df.columns])
        write_table(df, str(tmp_path / t), "csv")
        sources[t] = {"path": str(tmp_path / t), "format": "csv"}
    targets = {"output_dir": str(tmp_path / "out"), "output_10": {"file_name": "ten"}}
    got = crash_report(spark, {"data_sources": sources, "data_targets": targets}).collect()
    assert [(r.output_name, r.format) for r in got] == [("output_10", "csv")]
    assert got[0].row_count >= 5


def test_missing_column_an_analysis_reads_is_rejected(spark, tmp_path):
    from crashlens.sinks import write_table
    from crashlens.sources import load_source

    write_table(spark.createDataFrame([(1, "SPEEDING")], "CRASH_ID long, CHARGE string"), str(tmp_path / "c"), "csv")
    with pytest.raises(ValueError):
        load_source(spark, "charges", {"path": str(tmp_path / "c"), "format": "csv"})


def test_command_line_explains_plans_without_writing(tmp_path, data_root):
    folder = f"{data_root}/sf0.001"
    sources = {t: {"path": f"{folder}/{t}.parquet", "format": "parquet"} for t in ("units", "primary_person", "charges", "damages")}
    targets = {"output_dir": str(tmp_path / "out"), "output_10": {"file_name": "ten"}}
    path = tmp_path / "config.json"
    path.write_text(json.dumps({"data_sources": sources, "data_targets": targets}))
    env = dict(os.environ, PYTHONPATH=ROOT)
    result = subprocess.run(
        [sys.executable, "-m", "crashlens.plans.report", "--explain", str(path)],
        capture_output=True, text=True, env=env, timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "== output_10 ==" in result.stdout and "Physical Plan" in result.stdout
    assert not (tmp_path / "out").exists()


def test_duplicated_units_rows_change_only_the_raw_pair_analyses(spark, data_root):
    from crashlens.sources import read_crash_tables

    t = read_crash_tables(spark, f"{data_root}/sf0.01", ("units", "primary_person", "charges", "damages"))
    u, p, c, d = t["units"], t["primary_person"], t["charges"], t["damages"]
    doubled = u.unionByName(u.where("UNIT_NBR = 1"))
    unchanged = {
        "male_fatality_crashes": lambda units: A.male_fatality_crashes(p),
        "charged_motorcycle_unit_numbers": lambda units: A.charged_motorcycle_unit_numbers(units, c),
        "charged_motorcycles": lambda units: A.charged_motorcycles(units, c),
        "airbag_fatality_makes": lambda units: A.airbag_fatality_makes(p, units),
        "licensed_hit_and_run": lambda units: A.licensed_hit_and_run(units, p),
        "top_state_no_female": lambda units: A.top_state_no_female(units, p),
        "casualty_makes_3_to_5": lambda units: A.casualty_makes_3_to_5(units),
        "alcohol_zips_by_person": lambda units: A.alcohol_zips_by_person(p),
        "insured_high_damage": lambda units: A.insured_high_damage(units, d),
    }
    for name, fn in unchanged.items():
        assert rows_of(fn(u).collect()) == rows_of(fn(doubled).collect()), name
    pairs = A.pairs_per_style_ethnicity
    assert rows_of(pairs(u, p).collect()) != rows_of(pairs(doubled, p).collect())


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_salted_join_equals_the_plain_join_when_every_key_is_hot(spark, how):
    from crashlens.operators import salted_key_join

    # Made-up rows: one key with many rows, repeated rows and a NULL key.
    left = spark.createDataFrame(
        [(1, "a")] * 50 + [(1, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e")], "k long, v string"
    )
    right = spark.createDataFrame([(1,), (1,), (3,), (None,)], "k long")
    plain = left.join(right.distinct(), "k", how)
    for salts in (1, 2, 7):
        got = salted_key_join(left, right, ["k"], how, salts=salts)
        assert got.columns == left.columns
        assert rows_of(got.collect()) == rows_of(plain.collect())


def test_match_flag_marks_each_row_once(spark):
    from crashlens.operators import with_match_flag

    # Made-up rows: a key with many rows, repeated rows and a NULL key.
    left = spark.createDataFrame([(1, "a")] * 50 + [(1, "b"), (2, "c"), (None, "e"), (None, "e")], "k long, v string")
    right = spark.createDataFrame([(1,), (1,), (3,), (None,)], "k long")
    expected = [(k, v, k == 1) for k, v in left.collect()]
    for salts in (1, 7):
        assert rows_of(with_match_flag(left, right, ["k"], "known", salts=salts).collect()) == rows_of(expected)
    assert with_match_flag(left.limit(0), right, ["k"], "known").collect() == []
