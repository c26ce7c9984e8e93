"""Round trips through the four formats, CSV binding and publishing rules."""

import datetime
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.schemas import UNITS
from crashlens.sinks import publish, published_counts, read_written, validate_targets, write_table
from crashlens.sources import (
    CSV_DIALECT,
    ingest_manifest,
    load_source,
    read_csv_typed,
    read_csv_untyped,
    read_csv_with_quarantine,
)

from .helpers import assert_same_rows

UTC = datetime.timezone.utc
SCHEMA = T.StructType(
    [
        T.StructField("CRASH_ID", T.LongType()),
        T.StructField("UNIT_NBR", T.IntegerType()),
        T.StructField("OWNR_ZIP", T.StringType()),
        T.StructField("VEH_MAKE_ID", T.StringType()),
        T.StructField("EXTRACT_TS", T.TimestampType()),
    ]
)
# Made-up values chosen to break lossy writers: empty versus NULL, white
# space, tabs, quotes, commas, non-ASCII letters, leading zeros, microseconds.
AWKWARD = [
    (1, 1, "07001", " FORD ", datetime.datetime(2021, 1, 2, 3, 4, 5, 123456, tzinfo=UTC)),
    (2, None, "", "A\tB", datetime.datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)),
    (3, 2, None, 'say "hi", then go', None),
    (4, 3, "00000", "Škoda, Citroën", datetime.datetime(2022, 6, 1, tzinfo=UTC)),
    (4, 3, "00000", "Škoda, Citroën", datetime.datetime(2022, 6, 1, tzinfo=UTC)),
    (5, 4, "1", "", datetime.datetime(2023, 3, 3, 3, 3, 3, 1, tzinfo=UTC)),
]


@pytest.mark.parametrize("fmt", ["csv", "parquet", "orc", "json"])
def test_round_trip_keeps_every_value(spark, scratch, fmt):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = f"{scratch}/{fmt}"
    write_table(spark.createDataFrame(AWKWARD[:1], SCHEMA), path, fmt)
    assert write_table(df, path, fmt) == len(AWKWARD)
    back = read_written(spark, path, fmt, SCHEMA)
    assert back.schema == SCHEMA
    assert_same_rows(back.collect(), df.collect())


def test_csv_binds_by_header_name_and_drops_unknown_columns(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    shuffled = df.selectExpr("VEH_MAKE_ID", "'x' AS NOTE", "EXTRACT_TS", "CRASH_ID", "OWNR_ZIP", "UNIT_NBR")
    write_table(shuffled, f"{scratch}/c", "csv")
    back = read_csv_typed(spark, f"{scratch}/c", SCHEMA)
    assert back.columns == SCHEMA.fieldNames()
    assert_same_rows(back.collect(), df.collect())


def test_csv_files_with_different_headers_fail(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    write_table(df, f"{scratch}/c", "csv")
    df.select(*reversed(df.columns)).write.mode("append").options(**CSV_DIALECT).option("header", "true").csv(
        f"{scratch}/c"
    )
    with pytest.raises(Exception):
        read_csv_typed(spark, f"{scratch}/c", SCHEMA).collect()


def test_untyped_csv_names_columns_by_position(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA).select("CRASH_ID", "OWNR_ZIP", "VEH_MAKE_ID")
    df.write.options(**CSV_DIALECT).csv(f"{scratch}/u")
    back = read_csv_untyped(spark, f"{scratch}/u")
    assert back.columns == ["_c0", "_c1", "_c2"]
    expected = [(str(r[0]), r[1], r[2]) for r in df.collect()]
    assert_same_rows(back.collect(), expected)


def test_quarantine_sets_malformed_lines_apart(spark, scratch):
    path = f"{scratch}/q"
    os.makedirs(path)
    # Made-up extract lines; the last three are malformed on purpose.
    lines = [
        "CRASH_ID,UNIT_NBR,OWNR_ZIP,VEH_MAKE_ID,EXTRACT_TS",
        "1,1,07001,FORD,2021-01-02T03:04:05.123456Z",
        '2,,"",KIA,',
        "3,x1,07002,RAM,2021-01-02T03:04:05.000000Z",
        "4,2,07003,BMW",
        "5,2,07003,BMW,2021-01-02T03:04:05.000000Z,extra",
    ]
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    result = read_csv_with_quarantine(spark, path, SCHEMA, f"{scratch}/staged", f"{scratch}/bad")
    assert (result.loaded, result.quarantined) == (2, 3)
    got = result.rows.collect()
    assert_same_rows(
        got,
        [
            (1, 1, "07001", "FORD", datetime.datetime(2021, 1, 2, 3, 4, 5, 123456)),
            (2, None, "", "KIA", None),
        ],
    )
    bad = sorted(r.value for r in spark.read.text(f"{scratch}/bad").collect())
    assert bad == sorted(lines[3:])


def test_manifest_registers_named_tables(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    write_table(df, f"{scratch}/units", "csv")
    write_table(df.select("CRASH_ID", "OWNR_ZIP"), f"{scratch}/endorse", "csv")
    counts = ingest_manifest(spark, {"mystery_units": f"{scratch}/units", "endorse": f"{scratch}/endorse"})
    got = {r.table_name: (r.row_count, r.column_count) for r in counts.collect()}
    assert got == {"mystery_units": (6, 5), "endorse": (6, 2)}
    assert spark.table("mystery_units").count() == 6


def test_manifest_fails_on_missing_path(spark, scratch):
    with pytest.raises(Exception):
        ingest_manifest(spark, {"units": f"{scratch}/nowhere.csv"}).collect()


def _targets(scratch, **extra):
    targets = {"output_dir": f"{scratch}/out", "output_1": {"format": "csv", "file_name": "one"}}
    targets.update(extra)
    return targets


@pytest.mark.parametrize(
    "targets, error",
    [
        ({"output_1": {"file_name": "x"}}, KeyError),
        ({"output_dir": "/x", "output_1": {"format": "csv"}}, KeyError),
        ({"output_dir": "/x", "output_1": {"format": "avro", "file_name": "x"}}, ValueError),
        ({"output_dir": "/x", "output_1": {"format": "CSV", "file_name": "x"}}, ValueError),
    ],
)
def test_bad_configuration_is_rejected(targets, error):
    with pytest.raises(error):
        validate_targets(targets)


def test_publish_validates_everything_before_writing(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    targets = _targets(scratch, output_2={"format": "avro", "file_name": "two"})
    with pytest.raises(ValueError):
        publish(spark, {"output_1": df, "output_2": df}, targets)
    assert not os.path.exists(f"{scratch}/out")


def test_publish_writes_one_part_file_per_target(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA).repartition(4)
    empty = df.where("false")
    targets = _targets(
        scratch,
        output_2={"format": "json", "file_name": "two"},
        output_3={"file_name": "three"},
        output_9={"format": "orc", "file_name": "nine"},
    )
    summary = publish(spark, {"output_1": df, "output_2": df, "output_3": empty}, targets)
    got = {r.output_name: (r.format, r.row_count) for r in summary.collect()}
    assert got == {"output_1": ("csv", 6), "output_2": ("json", 6), "output_3": ("csv", 0)}
    for name in ("one", "two", "three"):
        parts = [f for f in os.listdir(f"{scratch}/out/{name}") if f.startswith("part-")]
        assert len(parts) == 1
    assert not os.path.exists(f"{scratch}/out/nine")
    header = open(
        [f"{scratch}/out/three/{f}" for f in os.listdir(f"{scratch}/out/three") if f.startswith("part-")][0]
    ).read()
    assert header.strip() == ",".join(SCHEMA.fieldNames())


def test_publish_can_keep_parallelism_for_large_tables(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA).repartition(3)
    targets = _targets(scratch, output_1={"format": "parquet", "file_name": "one", "single_file": False})
    publish(spark, {"output_1": df}, targets)
    parts = [f for f in os.listdir(f"{scratch}/out/one") if f.startswith("part-")]
    assert len(parts) > 1
    with pytest.raises(ValueError):
        validate_targets(_targets(scratch, output_1={"file_name": "x", "single_file": "no"}))


def test_atomic_publish_replaces_only_its_own_folders(spark, scratch):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    targets = _targets(scratch)
    publish(spark, {"output_1": df}, targets)
    owned: set = set()
    publish(spark, {"output_1": df.limit(2)}, targets, atomic=True, owned=owned)
    publish(spark, {"output_1": df.limit(1)}, targets, atomic=True, owned=owned)
    assert read_written(spark, f"{scratch}/out/one", "csv", SCHEMA).count() == 1
    kept = [d for d in os.listdir(f"{scratch}/out") if d.startswith("one.replaced-")]
    assert len(kept) == 1
    assert not [d for d in os.listdir(f"{scratch}/out") if ".staging-" in d]


def test_units_schema_round_trips_through_csv(spark, data_root, scratch):
    units = spark.read.parquet(f"{data_root}/sf0.001/units.parquet")
    write_table(units, f"{scratch}/u", "csv")
    back = read_written(spark, f"{scratch}/u", "csv", UNITS)
    assert back.schema == UNITS
    assert_same_rows(back.collect(), units.collect())


def test_untyped_csv_can_infer_types_when_asked(spark, scratch):
    df = spark.createDataFrame([(1, "07001"), (2, "75001")], "CRASH_ID long, OWNR_ZIP string")
    write_table(df, f"{scratch}/i", "csv")
    inferred = read_csv_untyped(spark, f"{scratch}/i", header=True, infer_types=True)
    assert dict(inferred.dtypes)["CRASH_ID"] == "int"
    assert sorted(r.OWNR_ZIP for r in inferred.collect()) == [7001, 75001]


def test_manifest_accepts_ready_made_frames(spark):
    df = spark.createDataFrame([(1, "x")], "CRASH_ID long, CHARGE string")
    got = ingest_manifest(spark, {"charges_in_memory": df}).collect()
    assert [(r.table_name, r.row_count, r.column_count) for r in got] == [("charges_in_memory", 1, 2)]
    assert spark.table("charges_in_memory").count() == 1


@pytest.mark.parametrize("fmt", ["csv", "parquet", "orc", "json"])
def test_a_lone_null_row_survives(spark, scratch, fmt):
    df = spark.createDataFrame([(None,), ("",), ("TX",)], "VEH_LIC_STATE_ID string")
    assert write_table(df, f"{scratch}/{fmt}", fmt, single_file=True) == 3
    assert sorted(map(str, read_written(spark, f"{scratch}/{fmt}", fmt, df.schema).collect())) == sorted(map(str, df.collect()))


def test_shared_folders_and_entries_without_a_result(spark, scratch):
    one, two = spark.range(1).toDF("n"), spark.range(2).toDF("n")
    targets = _targets(scratch, note="monthly", output_1={"file_name": "x"}, output_2={"file_name": "x"}, output_11={"format": "avro"})
    rows = publish(spark, {"output_1": one, "output_2": two}, targets).collect()
    assert [(r.output_name, r.row_count) for r in rows] == [("output_2", 2)]


def test_csv_keeps_line_breaks_quotes_and_texts_that_look_like_null(spark, tmp_path):
    texts = ["a\nb", "a\r\nb", "\r", "say \"no\"\n", "\\N", "\\\\N", "\\", "", None, ",", " \n "]
    for columns in ("CHARGE string", "CHARGE string, CRASH_ID long"):
        df = spark.createDataFrame([(x, 1)[: columns.count(",") + 1] for x in texts], columns)
        expected = sorted(map(str, df.collect()))
        folder = f"{tmp_path}/{columns.count(',')}"
        write_table(df, f"{folder}/written", "csv")
        assert sorted(map(str, read_written(spark, f"{folder}/written", "csv", df.schema).collect())) == expected
        targets = {"output_dir": folder, "output_1": {"format": "csv", "file_name": "published"}}
        publish(spark, {"output_1": df}, targets)
        loaded = load_source(spark, "notes", {"path": f"{folder}/published", "format": "csv"})
        assert sorted(map(str, loaded.select(*(F.col(c).cast(t) for c, t in df.dtypes)).collect())) == expected


def test_published_csv_rows_are_counted_by_many_tasks(spark, tmp_path):
    texts = ["a\nb", "a\r\nb", "\r", "say \"no\"\n", "\"", "\n\n\"\n", "5\" pipe", "\\\"", "\\N", "", None, ",", "x" * 90]
    lone = spark.createDataFrame([(x,) for x in texts * 40], "CHARGE string")
    context, whole = spark.sparkContext, spark.conf.get("spark.sql.files.maxPartitionBytes")
    for name, df in (("lone", lone), ("two", lone.withColumn("CRASH_ID", F.lit(1)))):
        targets = {"output_dir": str(tmp_path), "output_1": {"format": "csv", "file_name": name}}
        publish(spark, {"output_1": df}, targets)
        try:
            spark.conf.set("spark.sql.files.maxPartitionBytes", "501")
            context.setJobGroup(f"count {name}", "count")
            assert [r.row_count for r in published_counts(spark, targets).collect()] == [len(texts) * 40]
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
            context.setLocalProperty("spark.jobGroup.id", None)
        tracker = context.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(f"count {name}") for s in tracker.getJobInfo(job).stageIds]
        assert max(s.numTasks for s in stages if s) > 8
