"""The published report folders hold the ten answers, from Parquet and from CSV sources."""

import os

import pytest

from crashlens import jobs
from crashlens.plans import report as R
from crashlens.sinks import read_written, write_table
from crashlens.sources import read_crash_tables

from .helpers import assert_same_rows, duck


@pytest.mark.parametrize("which, text_sources", [("sf0.001", True), ("odd", False)])
def test_every_folder_holds_its_answer(spark, data_root, scratch, which, text_sources):
    folder = f"{data_root}/{which}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {which} tables")
    config = jobs.default_report_config(folder, f"{scratch}/report")
    tables = read_crash_tables(spark, folder)
    if text_sources:
        for name, table in tables.items():
            write_table(table, f"{scratch}/{name}", "csv")
            config["data_sources"][name] = f"{scratch}/{name}"
    config["data_targets"]["note"] = "monthly"  # names no result
    counts = {r.output_name: r.row_count for r in R.crash_report(spark, config, corrected=True).collect()}
    names = [f"output_{n}" for n in range(1, 11)]
    assert sorted(counts) == sorted(names)
    con = duck(folder)
    for name, plan in R.build_results(tables, R.CORRECTED, names).items():
        rows = read_written(spark, f"{scratch}/report/{name}", "csv", plan.schema).collect()
        assert_same_rows(rows, con.sql(jobs.CORRECTED_ANSWERS_SQL[name]).fetchall())
        assert counts[name] == len(rows)


@pytest.mark.parametrize("fmt", ["csv", "parquet", "orc", "json"])
def test_a_lone_null_is_a_row(spark, scratch, fmt):
    rows = spark.createDataFrame([(None,)], "STATE string")
    assert write_table(rows, f"{scratch}/{fmt}", fmt, single_file=True) == 1
    assert read_written(spark, f"{scratch}/{fmt}", fmt, rows.schema).collect() == rows.collect()
