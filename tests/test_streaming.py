"""Streaming jobs: stop and restart give the batch answer, nothing twice."""

import datetime
import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crashlens.functions.time import utc_day
from crashlens.operators import latest_versions
from crashlens.schemas import CHARGES, UNIT_KEY, UNITS
from crashlens.streaming import aggregates as G
from crashlens.streaming import ingest as I
from crashlens.streaming.versioned import read_batches, store_new_rows, write_version

from .helpers import assert_same_rows

UTC = datetime.timezone.utc


def _unit(crash, unit, make, state, inj, death, crash_ts, extract_ts):
    row = dict.fromkeys(UNITS.fieldNames())
    row.update(
        CRASH_ID=crash,
        UNIT_NBR=unit,
        VEH_MAKE_ID=make,
        VEH_LIC_STATE_ID=state,
        TOT_INJRY_CNT=inj,
        DEATH_CNT=death,
        CRASH_TS=crash_ts,
        EXTRACT_TS=extract_ts,
    )
    return tuple(row[c] for c in UNITS.fieldNames())


def d(day, hour=2):
    return datetime.datetime(2023, 1, day, hour, tzinfo=UTC)


# Made-up extracts arriving over four nights: a repeated delivery, a
# re-extract with a new make, a late row for an old crash day, a row
# without crash time and a NULL state.
NIGHTS = [
    [_unit(1, 1, "FORD", "TX", 1, 0, d(1, 9), d(2)), _unit(1, 2, "KIA", None, 0, 1, d(1, 9), d(2))],
    [_unit(1, 1, "FORD", "TX", 1, 0, d(1, 9), d(2)), _unit(2, 1, "RAM", "OK", None, 0, d(2, 23), d(3))],
    [_unit(1, 1, "FORDX", "TX", 2, 0, d(1, 9), d(4)), _unit(3, 1, "BMW", "TX", 1, 1, None, d(4))],
    [_unit(4, 1, "AUDI", "TX", 3, 0, d(1, 11), d(5)), _unit(2, 1, "RAM", "OK", None, 0, d(2, 23), d(3))],
]


def _land(spark, rows_by_night, path, schema):
    for rows in rows_by_night:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture
def all_units(spark):
    return spark.createDataFrame([r for night in NIGHTS for r in night], UNITS)


def test_ingest_drops_redelivered_rows_across_restarts(spark, scratch, all_units):
    landing, target, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    _land(spark, NIGHTS[:2], landing, UNITS)
    _run(I.ingest_units(spark, landing, target, cp, max_files_per_trigger=1))
    _land(spark, NIGHTS[2:], landing, UNITS)
    _run(I.ingest_units(spark, landing, target, cp, max_files_per_trigger=1))
    _run(I.ingest_units(spark, landing, target, cp, max_files_per_trigger=1))
    assert_same_rows(I.ingested_units(spark, target).collect(), all_units.distinct().collect())


def test_merge_keeps_latest_version_across_restarts(spark, scratch, all_units):
    landing, table, cp = f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp"
    _land(spark, NIGHTS[:3], landing, UNITS)
    _run(I.merge_units(spark, landing, table, cp, max_files_per_trigger=1))
    _land(spark, NIGHTS[3:], landing, UNITS)
    _run(I.merge_units(spark, landing, table, cp, max_files_per_trigger=1))
    expected = latest_versions(all_units, UNIT_KEY, "EXTRACT_TS")
    assert_same_rows(I.current_units(spark, table).collect(), expected.collect())
    got = {r.UNIT_NBR: r.VEH_MAKE_ID for r in I.current_units(spark, table).where("CRASH_ID = 1").collect()}
    assert got == {1: "FORDX", 2: "KIA"}


def test_merge_replayed_batches_give_latest_versions(spark, scratch, all_units):
    table = f"{scratch}/table"
    for batch_id, night in enumerate(NIGHTS):
        batch = spark.createDataFrame(night, UNITS)
        I.merge_batch_into_current(spark, batch, table, batch_id)
        I.merge_batch_into_current(spark, batch, table, batch_id)
    expected = latest_versions(all_units, UNIT_KEY, "EXTRACT_TS")
    assert_same_rows(I.current_units(spark, table).collect(), expected.collect())


def test_merge_writes_only_the_batches_and_reads_older_snapshots(spark, scratch, all_units):
    table, night = f"{scratch}/table", spark.createDataFrame(NIGHTS[-1], UNITS)
    for batch_id in range(8):
        I.merge_batch_into_current(spark, night, table, batch_id)
    assert [x.name for x in Path(table).iterdir()] == ["delta"]
    all_units.write.parquet(f"{table}/base/v=000000000003")
    expected = latest_versions(all_units, UNIT_KEY, "EXTRACT_TS")
    assert_same_rows(I.current_units(spark, table).collect(), expected.collect())


def test_daily_casualties_count_late_rows_on_crash_day(spark, scratch):
    landing, table, cp = f"{scratch}/in", f"{scratch}/daily", f"{scratch}/cp"
    _land(spark, NIGHTS[:2], landing, UNITS)
    _run(G.daily_casualties_by_state(spark, landing, table, cp, max_files_per_trigger=1))
    _land(spark, NIGHTS[2:], landing, UNITS)
    _run(G.daily_casualties_by_state(spark, landing, table, cp, max_files_per_trigger=1))
    got = G.current_result(spark, table, G.DAILY_CASUALTIES).collect()
    day = datetime.date
    assert_same_rows(
        got,
        [
            (day(2023, 1, 1), "TX", 3, 6, 0),
            (day(2023, 1, 1), None, 1, 0, 1),
            (day(2023, 1, 2), "OK", 1, 0, 0),
        ],
    )


def test_daily_uses_utc_day_whatever_the_session_zone(spark, scratch):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([(d(2, 3),)], "t timestamp").select(utc_day("t").alias("day"))
        assert df.first().day == datetime.date(2023, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_speeding_charges_by_make_counts_each_charge_once(spark, scratch, all_units):
    makes = G.write_unit_makes(all_units, f"{scratch}/makes")
    row = dict.fromkeys(CHARGES.fieldNames())

    def charge(crash, unit, text, ts):
        r = dict(row, CRASH_ID=crash, UNIT_NBR=unit, CHARGE=text, EXTRACT_TS=ts)
        return tuple(r[c] for c in CHARGES.fieldNames())

    # Made-up charges: a repeated delivery, a lower-case charge, a NULL key and one for an unknown unit.
    nights = [
        [charge(1, 1, "SPEEDING", d(2)), charge(1, 2, "FAIL TO CONTROL SPEED", d(2))],
        [charge(1, 1, "SPEEDING", d(2)), charge(2, 1, "speeding", d(3)), charge(None, 1, "SPEEDING", d(3))],
        [charge(9, 9, "SPEEDING", d(4)), charge(4, 1, "SPEEDING", d(5))],
    ]
    landing, table, cp = f"{scratch}/in", f"{scratch}/speed", f"{scratch}/cp"
    _land(spark, nights[:1], landing, CHARGES)
    _run(G.speeding_charges_by_make(spark, landing, makes, table, cp, max_files_per_trigger=1))
    _land(spark, nights[1:], landing, CHARGES)
    _run(G.speeding_charges_by_make(spark, landing, makes, table, cp, max_files_per_trigger=1))
    got = G.current_result(spark, table, G.SPEEDING_BY_MAKE).collect()
    assert_same_rows(got, [("FORDX", 1), ("KIA", 1), ("AUDI", 1)])


def test_latest_versions_matches_brute_force(spark, all_units):
    got = latest_versions(all_units, UNIT_KEY, "EXTRACT_TS").collect()
    rows = [r for night in NIGHTS for r in night]
    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or r[-1] > best[k][-1]:
            best[k] = r
    expected = spark.createDataFrame(list(best.values()), UNITS).collect()
    assert_same_rows(got, expected)


def test_replayed_batches_store_every_new_row_once(spark, scratch, all_units):
    for batch_id, night in enumerate([*NIGHTS, NIGHTS[0]]):
        for _ in range(2):
            fresh = store_new_rows(spark, spark.createDataFrame(night, UNITS), scratch, batch_id, I.UNIT_VERSION)
    assert fresh.count() == 0
    assert_same_rows(read_batches(spark, scratch, UNITS).collect(), all_units.distinct().collect())


def test_rows_without_extract_time_are_stored_once(spark, scratch):
    row = _unit(None, 1, "KIA", None, 1, 0, None, None)
    for batch_id in range(2):
        store_new_rows(spark, spark.createDataFrame([row, row], UNITS), scratch, batch_id, I.UNIT_VERSION)
    assert_same_rows(read_batches(spark, scratch, UNITS).collect(), [row])


def test_streams_keep_no_state(spark, scratch):
    _land(spark, NIGHTS, f"{scratch}/in", UNITS)
    for name, job in (("ingest", I.ingest_units), ("daily", G.daily_casualties_by_state)):
        query = job(spark, f"{scratch}/in", f"{scratch}/{name}", f"{scratch}/{name}_cp")
        _run(query)
        assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)


def test_republish_rewrites_only_outputs_that_read_changed_tables(spark, scratch, data_root):
    from crashlens.sources import read_crash_tables
    from crashlens.streaming.refresh import REFRESH_TABLES, republish

    tables = read_crash_tables(spark, f"{data_root}/sf0.001", REFRESH_TABLES)
    for name, df in tables.items():
        write_version(df, f"{scratch}/bronze/{name}", 0)
    targets = {"output_dir": f"{scratch}/out"}
    for n in range(1, 11):
        targets[f"output_{n}"] = {"format": "csv", "file_name": f"output_{n}"}
    owned: set = set()
    first = republish(spark, f"{scratch}/bronze", targets, owned)
    assert first.count() == 10
    again = republish(spark, f"{scratch}/bronze", targets, owned, {"damages"})
    assert [r.output_name for r in again.collect()] == ["output_9"]
    persons = republish(spark, f"{scratch}/bronze", targets, owned, {"primary_person"})
    assert sorted(r.output_name for r in persons.collect()) == sorted(
        ["output_1", "output_3", "output_4", "output_5", "output_7", "output_8", "output_10"]
    )


def test_a_much_delayed_extract_is_kept(spark, scratch):
    """Made-up extracts of days 1, 20 and 5, landed and processed in that order, one of them twice."""
    rows = [_unit(k, 1, "KIA", "TX", 1, 0, d(1), d(day)) for k, day in enumerate((1, 20, 5))]
    landing = f"{scratch}/in"
    for row in [*rows, rows[2]]:
        _land(spark, [[row]], landing, UNITS)
        _run(I.ingest_units(spark, landing, f"{scratch}/out", f"{scratch}/cp1"))
        _run(G.daily_casualties_by_state(spark, landing, f"{scratch}/daily", f"{scratch}/cp2"))
    assert I.ingested_units(spark, f"{scratch}/out").count() == 3
    assert [r.UNIT_ROWS for r in G.current_result(spark, f"{scratch}/daily", G.DAILY_CASUALTIES).collect()] == [3]


def test_a_batch_has_few_files_however_many_days_and_tasks(spark, scratch):
    rows = [_unit(k, 1, "FORD", "TX", 1, 0, d(1), d(2 + k % 25)) for k in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        fresh = store_new_rows(spark, spark.createDataFrame(rows, UNITS), scratch, 0, I.UNIT_VERSION)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert fresh.count() == 200
    assert len(list(Path(scratch).rglob("*.parquet"))) <= 2


def test_periods_with_very_many_rows_are_dealt_over_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("crashlens.streaming.versioned._ROWS_A_TASK", 20)
    rows = [_unit(None if k % 7 == 0 else k, k, "FORD", "TX", 1, 0, d(1), d(2 + k // 150)) for k in range(160)]
    for batch_id, some in enumerate((rows[:100] * 2, rows[50:] * 2, rows)):
        store_new_rows(spark, spark.createDataFrame(some, UNITS), scratch, batch_id, I.UNIT_VERSION)
    assert_same_rows(read_batches(spark, scratch, UNITS).collect(), spark.createDataFrame(rows, UNITS).collect())


def test_micro_batches_can_be_limited_in_bytes(spark, scratch):
    _land(spark, NIGHTS * 2, f"{scratch}/in", UNITS)
    for name, most, batches in (("few", 2**30, 1), ("many", 1, 8)):
        _run(I.ingest_units(spark, f"{scratch}/in", f"{scratch}/{name}", f"{scratch}/cp_{name}", max_bytes_per_trigger=most))
        assert len(list(Path(f"{scratch}/{name}").glob("v=*"))) == batches
        assert I.ingested_units(spark, f"{scratch}/{name}").count() == 6


def test_extracts_of_all_tables_that_arrive_together_share_one_report(spark, scratch, monkeypatch):
    from crashlens.schemas import TABLES
    from crashlens.streaming import refresh as R

    together = threading.Barrier(len(R.REFRESH_TABLES), timeout=120)
    held = []

    def write_slowly(batch, table_dir, batch_id):
        together.wait()
        if table_dir.endswith("/units"):
            time.sleep(3)  # the other tables are stored long before
        return write_version(batch, table_dir, batch_id)

    def republish(spark, bronze_dir, *args):
        held.append({name: df.count() for name, df in R.bronze_tables(spark, bronze_dir).items()})

    monkeypatch.setattr(R, "write_version", write_slowly)
    monkeypatch.setattr(R, "republish", republish)
    folders = {name: f"{scratch}/in/{name}" for name in R.REFRESH_TABLES}
    targets = {"output_dir": f"{scratch}/out", "output_6": {"file_name": "makes"}}
    for arrivals in (1, 2):
        for name, folder in folders.items():
            _land(spark, [[(None,) * len(TABLES[name])]], folder, TABLES[name])
        for query in R.refresh_report(spark, folders, targets, f"{scratch}/bronze", f"{scratch}/cp"):
            _run(query)
        assert held == [dict.fromkeys(folders, n) for n in range(1, arrivals + 1)]


def test_a_batch_that_fails_to_be_stored_does_not_hold_up_the_report(spark, scratch, monkeypatch):
    from crashlens.schemas import TABLES
    from crashlens.streaming import refresh as R

    together = threading.Barrier(len(R.REFRESH_TABLES), timeout=120)
    published = []

    def write_or_fail(batch, table_dir, batch_id):
        together.wait()
        if table_dir.endswith("/units"):
            time.sleep(1)
            raise OSError("made-up failure of the test")
        return write_version(batch, table_dir, batch_id)

    monkeypatch.setattr(R, "write_version", write_or_fail)
    monkeypatch.setattr(R, "republish", lambda *args: published.append(args))
    folders = {name: f"{scratch}/in/{name}" for name in R.REFRESH_TABLES}
    for name, folder in folders.items():
        _land(spark, [[(None,) * len(TABLES[name])]], folder, TABLES[name])
    targets = {"output_dir": f"{scratch}/out", "output_6": {"file_name": "makes"}}
    units, *others = R.refresh_report(spark, folders, targets, f"{scratch}/bronze", f"{scratch}/cp")
    for query in others:
        _run(query)
    with pytest.raises(StreamingQueryException):
        units.awaitTermination()
    assert len(published) == 1
