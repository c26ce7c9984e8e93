"""Unit histories, uniform labels and case files on small made-up rows."""

import datetime

from crashlens.plans import records as H
from crashlens.sinks import read_written, write_table

DAY = lambda n: datetime.datetime(2025, 1, n)
CATCH_ALL = 99999999


def _units(spark, rows):
    return spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, EXTRACT_TS timestamp, VEH_MAKE_ID string, VEH_BODY_STYL_ID string, CRASH_TS timestamp, DEATH_CNT int")


def test_a_return_to_earlier_values_is_a_new_version(spark):
    rows = [
        (1, 1, DAY(1), "FORD", None, None, 0),
        (1, 1, DAY(2), "FORD", None, None, 0),
        (1, 1, DAY(3), "Ford", None, None, 0),
        (1, 1, DAY(4), None, None, None, None),
        (1, 1, DAY(5), None, None, None, None),
        (1, 1, DAY(6), "FORD", None, None, 0),
        (CATCH_ALL, 70, DAY(2), "NA", None, None, 0),
        (CATCH_ALL, 71, DAY(2), "NA", None, None, 0),
    ]
    history = H.unit_history(_units(spark, rows[::-1] + rows))
    got = sorted((r.CRASH_ID, r.UNIT_NBR, r.VERSION, r.VEH_MAKE_ID, r.VALID_FROM.day, r.VALID_TO and r.VALID_TO.day) for r in history.collect())
    assert got == [
        (1, 1, 1, "FORD", 1, 3), (1, 1, 2, "Ford", 3, 4), (1, 1, 3, None, 4, 6), (1, 1, 4, "FORD", 6, None),
        (CATCH_ALL, 70, 1, "NA", 2, None), (CATCH_ALL, 71, 1, "NA", 2, None),
    ]
    known = lambda at: sorted((r.CRASH_ID, r.UNIT_NBR, r.VEH_MAKE_ID) for r in H.units_as_known(history, at).collect())
    assert known(DAY(1)) == [(1, 1, "FORD")]
    assert known(DAY(5)) == [(1, 1, None), (CATCH_ALL, 70, "NA"), (CATCH_ALL, 71, "NA")]
    assert H.unit_history(_units(spark, [])).count() == 0


def test_labels_lose_stray_space_and_case_in_any_language(spark, scratch):
    labels = ["  tx", "TX ", "t  x", "99", " \t", None, "straße", "mini i", "ísi", "TX"]
    table = spark.createDataFrame([(k, x, x) for k, x in enumerate(labels)], "CRASH_ID long, STATE_ID string, CHARGE string")
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))  # where the capital of i is not I
    try:
        mapping = {r.LABEL: (r.STANDARD_LABEL, r.ROW_COUNT) for r in H.standardise_tables(spark, {"units": table, "again": table}, scratch).where("TABLE_NAME = 'units'").collect()}
    finally:
        locale.setDefault(before)
    upper = ["TX", "TX", "T X", "99", "", None, "STRASSE", "MINI I", "ÍSI", "TX"]
    assert mapping == {x: (y, 1) for x, y in zip(labels, upper) if x is not None}
    written = spark.read.parquet(f"{scratch}/units")
    assert [tuple(r) for r in written.orderBy("CRASH_ID").collect()] == [(k, y, x) for k, (x, y) in enumerate(zip(labels, upper))]
    again = H.with_standard_labels(written)
    assert sorted(map(str, again.collect())) == sorted(map(str, written.collect()))


def test_case_files_keep_units_without_details_and_tell_entries_apart(spark, scratch):
    units = _units(spark, [(1, 1, DAY(1), "OLD", None, None, 0), (1, 1, DAY(2), "NEW", "SUV", DAY(1), 0), (CATCH_ALL, 7, DAY(1), None, None, None, 0)] * 2)
    persons = spark.createDataFrame([(1, 1, 2, "DRIVER", None), (1, 1, None, "DRIVER", None), (1, 1, 2, "DRIVER", None), (1, None, 3, "X", "X"), (None, 1, 4, "X", "X")], "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string, PRSN_INJRY_SEV_ID string")
    charges = spark.createDataFrame([(1, 1, 1, "b\n\"x\"", None), (1, 1, 1, "B", None), (CATCH_ALL, 7, None, None, None), (CATCH_ALL, 8, 1, "C", "C")], "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, CHARGE string, CITATION_NBR string")
    endorse = spark.createDataFrame([(1, 1, "\U0001f697"), (1, 1, "！"), (1, 1, "NONE"), (1, 1, None)], "CRASH_ID long, UNIT_NBR int, DRVR_LIC_ENDORS_ID string")
    restricts = spark.createDataFrame([(1, 1, None)], "CRASH_ID long, UNIT_NBR int, DRVR_LIC_RESTRIC_ID string")
    files = H.unit_case_files(units, persons, charges, endorse, restricts)
    write_table(files, f"{scratch}/files", "json")
    for df in (files, read_written(spark, f"{scratch}/files", "json", files.schema)):
        first, other = sorted(df.collect())
        assert (first.VEH_MAKE_ID, first.VEH_BODY_STYL_ID, first.CRASH_TS) == ("NEW", "SUV", DAY(1))
        assert [tuple(x) for x in first.PERSONS] == [(None, "DRIVER", None), (2, "DRIVER", None)]
        assert [tuple(x) for x in first.CHARGES] == [(1, "B", None), (1, "b\n\"x\"", None)]
        assert (first.ENDORSEMENTS, first.RESTRICTIONS) == (["NONE", "！", "\U0001f697"], [])
        assert (other.UNIT_NBR, other.PERSONS, [tuple(x) for x in other.CHARGES], other.ENDORSEMENTS) == (7, [], [(None, None, None)], [])
