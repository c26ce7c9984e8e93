"""Editions, archives, releases and odds on small made-up rows."""

import datetime
import re

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import archive as V
from crashlens.plans import editions as E
from crashlens.plans import release as R
from crashlens.plans.events import repeated_reports
from crashlens.plans.odds import FACTORS, death_odds_ratios
from crashlens.plans.quality import column_drift
from crashlens.schemas import CHARGES, PRIMARY_PERSON, TABLES, UNITS
from crashlens.sinks import read_written, write_table


def at(month, day=1, hour=0, year=2024):
    return datetime.datetime(year, month, day, hour, tzinfo=datetime.timezone.utc)


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def unit(crash, number, extract, crashed, injuries=0, deaths=0, vin=None):
    return dict(CRASH_ID=crash, UNIT_NBR=number, EXTRACT_TS=extract, CRASH_TS=crashed, TOT_INJRY_CNT=injuries, DEATH_CNT=deaths, VIN=vin)


def test_revisions_follow_what_was_known(spark):
    rows = [
        unit(1, 1, at(1, 20), at(1, 5), 1, None), unit(1, 1, at(2), at(1, 5), 2, 1),  # the second is too late for 1 February
        unit(2, 1, at(3, 3), at(1, 31, 23), 4), unit(2, 1, at(5), None, 4),  # loses its crash time later on
    ]
    got = E.casualty_revisions(table(spark, UNITS, rows * 2)).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(1, 1, 1, 0, 2, 1), (3, 2, 6, 1, 2, 1)]


def test_changes_between_editions_swap_with_the_editions(spark):
    edition = lambda rows: {"output_1": spark.createDataFrame(rows, "a string, n long")}
    old, new = edition([("x", 1), (None, 2), ("same", 3)]), edition([("x", 5), (None, 2), ("same", 3)])
    rows = lambda a, b: sorted(map(tuple, E.result_changes(a, b).collect()))
    assert rows(old, new) == [("output_1", "ADDED", ["x", "5"]), ("output_1", "REMOVED", ["x", "1"])]
    assert rows(new, old) == [("output_1", "ADDED", ["x", "1"]), ("output_1", "REMOVED", ["x", "5"])]
    assert rows(old, old) == []


def test_changes_of_the_report_equal_those_of_two_cut_reports(spark, data_root):
    folder = f"{data_root}/sf0.001"
    cuts = []
    for year in (2024, 2025):
        cut = {}
        for name in ("units", "primary_person", "charges", "damages"):
            rows = spark.read.parquet(f"{folder}/{name}.parquet")
            cut[name] = rows.where(f"EXTRACT_TS < timestamp'{year}-01-01 00:00:00'") if "EXTRACT_TS" in rows.columns else rows
        results = E.build_results(E.deduplicate_inputs(cut), E.CORRECTED, list(E.CORRECTED))
        cuts.append({(name, tuple(None if x is None else str(x) for x in r)) for name, df in results.items() for r in df.collect()})
    expected = {(n, "REMOVED", r) for n, r in cuts[0] - cuts[1]} | {(n, "ADDED", r) for n, r in cuts[1] - cuts[0]}
    got = [(r.OUTPUT_NAME, r.CHANGE, tuple(r.RESULT_ROW)) for r in jobs.report_changes(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_editions_staged_in_one_pass_equal_tables_cut_one_by_one(spark, scratch):
    days = [datetime.date(2024, month, 1) for month in (2, 3, 5)]
    units = [
        unit(1, 1, at(1, 5), None, 1), unit(1, 1, at(2, 5), None, 2), unit(1, 1, at(4, 5), None, 3),  # another row in every edition
        unit(2, 1, at(1, 5), None, 1), unit(2, 1, at(3), None, 2), unit(2, 1, at(5), None, 3),  # on the day itself is too late
        unit(3, None, at(2, 5), None, 4), unit(None, None, at(1, 5), None, 5), unit(4, 1, None, None, 6), unit(5, 1, at(6), None, 7),
    ]
    charges = [dict(CRASH_ID=k, UNIT_NBR=1, CHARGE=text, EXTRACT_TS=ts) for k, text, ts in ((1, "A", at(1, 5)), (1, "A", at(2, 5)), (None, None, at(4)), (2, "B", None))]
    persons = [dict(CRASH_ID=1, PRSN_NBR=n, EXTRACT_TS=at(n)) for n in range(1, 7)]
    tables = {"units": table(spark, UNITS, units * 2), "primary_person": table(spark, PRIMARY_PERSON, persons * 2), "charges": table(spark, CHARGES, charges * 2), "damages": table(spark, TABLES["damages"], [{"CRASH_ID": 1}, {}] * 2)}
    staged = E.stage_editions(tables, days, scratch)
    for edition, day in enumerate(days):
        cut = {name: t.where(f"EXTRACT_TS < timestamp'{day} 00:00:00Z'") if name != "damages" else t for name, t in tables.items()}
        for name, expected in E.deduplicate_inputs(cut).items():
            got = staged[name].where(f"FIRST_EDITION <= {edition} AND LAST_EDITION >= {edition}").drop("FIRST_EDITION", "LAST_EDITION")
            assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(got.columns).collect())), (name, day)


def test_changes_are_found_in_one_shuffle(spark):
    edition = {f"output_{n}": spark.range(3).selectExpr(f"id + {n} AS n") for n in range(4)}
    plan = E.result_changes(edition, edition)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_drift_compares_keys_and_times_as_numbers(spark):
    bac = (0.0, -0.0, float("nan"), float("nan"), None, 1.5)
    rows = [dict(CRASH_ID=k % 2, PRSN_BAC_TEST_RSLT=b, DRVR_ZIP=zip_code, EXTRACT_TS=ts) for k, (b, zip_code, ts) in enumerate(zip(bac, ("1", " 1", "", None, "NA", "1"), (at(1), at(1), at(2), at(1), None, at(2))))]
    drift = column_drift({"primary_person": table(spark, PRIMARY_PERSON, rows)})
    january, february = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in drift.collect()}
    expected = {
        "CRASH_ID": ((3, 0, 2, 2), (2, 0, 2, 0), (1, 0, 1, 0)), "PRSN_BAC_TEST_RSLT": ((3, 0, 2, 2), (2, 0, 2, 1), (1, 1, 0, 0)),
        "DRVR_ZIP": ((3, 1, 2, 2), (2, 0, 2, 1), (1, 0, 1, 1)), "EXTRACT_TS": ((3, 0, 1, 1), (2, 0, 1, 1), (1, 1, 0, 0)), "PRSN_AGE": ((3, 3, 0, 0), (2, 2, 0, 0), (1, 1, 0, 0)),
    }
    for column, counts in expected.items():
        assert tuple(got[column, month] for month in (january, february, None)) == counts, column
    plan = drift._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"cast\((?:unix_micros\()?(?:CRASH_ID|PRSN_AGE|EXTRACT_TS)#\S+ as string\)", plan) == []


def test_archive_keeps_every_row_and_reads_single_months(spark, scratch):
    units = [unit(1, 1, at(5), at(2, 1)), unit(1, 2, at(5), at(1, 31, 23)), unit(V.UNLINKED_CRASH, 1, at(5), at(3)), unit(None, 1, at(5), at(3)), unit(2, 1, at(5), None)]
    tables = {"units": table(spark, UNITS, units + units[:1]), "charges": table(spark, CHARGES, [{"CRASH_ID": k} for k in (1, 1, 9, None, V.UNLINKED_CRASH)])}
    january = datetime.date(2024, 1, 1)
    for _ in range(2):  # the second run replaces the first
        listed = sorted(V.archive_tables(spark, tables, scratch).collect(), key=str)
        assert [tuple(r) for r in listed] == [("charges", None, 3, 1), ("charges", january, 2, 1), ("units", None, 3, 1), ("units", january, 3, 1)]
    for name, rows in tables.items():
        assert sorted(map(str, V.read_archived(spark, scratch, name).drop(V.MONTH).collect())) == sorted(map(str, rows.collect()))
    month = V.read_archived(spark, scratch, "units", january, january)
    assert month.count() == 3
    scan = [line for line in month._jdf.queryExecution().toString().splitlines() if "FileScan" in line][-1]
    assert "PartitionFilters: [isnotnull(CRASH_MONTH" in scan


def test_no_released_traits_fit_few_people(spark):
    person = lambda k, **traits: dict(dict(CRASH_ID=k, UNIT_NBR=1, PRSN_NBR=1, PRSN_AGE=39, DRVR_ZIP=" 78701", PRSN_GNDR_ID="MALE"), **traits)
    rows = [person(k) for k in range(5)] + [person(0)]  # five people share all traits
    rows += [person(k, DRVR_ZIP=f"{k}23456") for k in range(1, 6)]  # five more once their area is hidden
    rows += [person(9, PRSN_GNDR_ID=None, PRSN_INJRY_SEV_ID=s) for s in "ABCDEF"]  # one person in six records
    released, withheld = R.public_persons(table(spark, PRIMARY_PERSON, rows))
    assert sorted(tuple(r)[:3] for r in released.collect()) == [(30, "***", "MALE")] * 5 + [(30, "787", "MALE")] * 5
    assert withheld.count() == 6


def test_charge_sheets_come_back_unchanged(spark, scratch):
    texts = [' "a", b ', "back\\slash\\", "two\nlines", "tab\there", "é  ", "", None, "\\N", "cr\r\nlf", "'x'"]
    rows = [dict(CRASH_ID=k % 3 or None, UNIT_NBR=1, CITATION_NBR=t, CHARGE=texts[-k]) for k, t in enumerate(texts)]
    sheets = R.charge_sheets(table(spark, CHARGES, rows * 2))
    write_table(sheets, scratch, "csv")
    expected = {}
    for r in rows:
        expected.setdefault((r["CRASH_ID"], 1, None), set()).add(f"{r['CITATION_NBR'] or ''}\t{r['CHARGE'] or ''}")
    got = {tuple(r)[:3]: (r.CHARGES, r.SHEET) for r in read_written(spark, scratch, "csv", sheets.schema).collect()}
    assert got == {k: (len(v), "\n".join(sorted(v))) for k, v in expected.items()}


def _odds_by_newton(cases):
    """Brute force: Newton's method on the dense matrix of all labels."""
    names = sorted({x for labels, _ in cases for x in labels}, key=str)
    x = np.array([[1.0] + [name in labels for name in names] for labels, _ in cases])
    y, penalty = np.array([k for _, k in cases], float), np.diag([0.0] + [1.0] * len(names))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
    return dict(zip(names, np.exp(beta[1:])))


def test_odds_ratios_equal_newtons_method(spark):
    rng = np.random.default_rng(3)
    pick = lambda *labels: labels[rng.integers(len(labels))]
    rows = [
        dict(CRASH_ID=k, PRSN_AGE=pick(9, 10, 45, None), PRSN_AIRBAG_ID=pick("DEPLOYED", "a=b", None), PRSN_HELMET_ID="ONE",
             PRSN_GNDR_ID=pick("MALE", "FEMALE"), PRSN_INJRY_SEV_ID=pick("KILLED", "NOT INJURED", "killed", "NA", None))
        for k in range(300)
    ]
    cases = []
    for r in rows:
        if r["PRSN_INJRY_SEV_ID"] not in (None, "NA"):
            labels = dict(r, AGE_GROUP=None if r["PRSN_AGE"] is None else str(r["PRSN_AGE"] // 10 * 10))
            cases.append(({(f, labels.get(f)) for f in FACTORS}, r["PRSN_INJRY_SEV_ID"] == "KILLED"))
    got = death_odds_ratios(table(spark, PRIMARY_PERSON, rows * 2)).collect()
    expected = _odds_by_newton(cases)
    assert {(r.FACTOR, r.LABEL) for r in got} == set(expected)
    for r in got:
        held = [killed for labels, killed in cases if (r.FACTOR, r.LABEL) in labels]
        assert (r.CASES, r.KILLED) == (len(held), sum(held))
        assert abs(r.ODDS_RATIO - expected[r.FACTOR, r.LABEL]) < 1e-7
    assert death_odds_ratios(table(spark, PRIMARY_PERSON, [r for r in rows if r["PRSN_INJRY_SEV_ID"] == "KILLED"])).count() == 0


def test_odds_ratios_in_a_session_that_observed_a_query(spark):
    observed = Observation()
    spark.range(3).observe(observed, F.count(F.lit(1)).alias("n")).collect()
    assert observed.get == {"n": 3}
    rows = [dict(CRASH_ID=k, PRSN_GNDR_ID="MALE", PRSN_INJRY_SEV_ID=severity) for k, severity in enumerate(["KILLED", "NOT INJURED"])]
    got = death_odds_ratios(table(spark, PRIMARY_PERSON, rows)).collect()
    assert {(r.CASES, r.KILLED, round(r.ODDS_RATIO, 7)) for r in got} == {(2, 1, 1.0)} and len(got) == len(FACTORS)


def test_reports_of_one_event_are_gathered(spark):
    vin = "1FTFW1ET0EFA00000"
    rows = [
        unit(1, 1, at(5), at(1, 1, 1), vin=vin), unit(2, 1, at(5), at(1, 2, 1), vin=vin), unit(3, 1, at(5), at(1, 3, 1), vin=vin),  # exactly a day apart
        unit(4, 1, at(5), at(1, 4, 2), vin=vin), unit(5, 1, at(5), at(1, 1), vin="SHORT"), unit(6, 1, at(5), at(1, 1), vin="SHORT"),
        unit(7, 1, at(5), None, vin=vin), unit(V.UNLINKED_CRASH, 1, at(5), at(1, 1, 1), vin=vin), unit(8, 1, at(5), at(1), vin=vin.lower()),
    ]
    assert sorted(map(tuple, repeated_reports(table(spark, UNITS, rows * 2)).collect())) == [(1, 3, 3), (2, 3, 3), (3, 3, 3)]
    assert repeated_reports(table(spark, UNITS, [])).count() == 0
