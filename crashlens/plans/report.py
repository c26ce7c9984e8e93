"""The crash report job: read the tables, run the ten analyses, publish.

A job configuration has two parts, in the same shape report users already
keep::

    {
      "data_sources": {"units": "/data/units.csv", "charges": {...}, ...},
      "data_targets": {
        "output_dir": "/reports/2024",
        "output_1": {"format": "csv", "file_name": "output_1"},
        ...
      }
    }

A source is a path (format from its extension, headed CSV otherwise) or a
mapping with ``path`` and ``format``.  ``output_n`` publishes analysis n.
The whole configuration is validated before anything is written: a
missing output folder, a missing folder name or an unknown format fails
the job, and the command-line entry exits with a non-zero status.

Run it with ``spark-submit --py-files crashlens.zip crashlens/plans/report.py
config.json`` or ``python -m crashlens.plans.report [--corrected] [--latest
STAGING] [--explain] config.json``; ``--explain`` prints each output's
formatted physical plan instead of writing.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.analyses import (
    airbag_fatality_makes,
    alcohol_zips_by_crash,
    alcohol_zips_by_person,
    casualty_makes_3_to_5,
    charged_motorcycle_unit_numbers,
    charged_motorcycles,
    insured_high_damage,
    licensed_hit_and_run,
    male_fatalities_as_coded,
    male_fatality_crashes,
    speeding_makes,
    top_ethnicity_per_body_style,
    top_state_no_female,
)
from crashlens.plans.conformed import units_latest_version
from crashlens.schemas import ALIASES
from crashlens.sinks import publish, validate_targets, write_table
from crashlens.sources import load_source
from crashlens.sources.tables import source_format

Tables = Mapping[str, DataFrame]
Analysis = tuple[Callable[..., DataFrame], tuple[str, ...]]

_P, _U, _C, _D = "primary_person", "units", "charges", "damages"

# Analysis published under each output name, with the tables it reads.
AS_CODED: dict[str, Analysis] = {
    "output_1": (male_fatalities_as_coded, (_P,)),
    "output_2": (charged_motorcycle_unit_numbers, (_U, _C)),
    "output_3": (airbag_fatality_makes, (_P, _U)),
    "output_4": (licensed_hit_and_run, (_U, _P)),
    "output_5": (top_state_no_female, (_U, _P)),
    "output_6": (casualty_makes_3_to_5, (_U,)),
    "output_7": (top_ethnicity_per_body_style, (_U, _P)),
    "output_8": (alcohol_zips_by_person, (_P,)),
    "output_9": (insured_high_damage, (_U, _D)),
    "output_10": (speeding_makes, (_U, _P, _C)),
}

# The same report with the three analyses that miscount replaced.
CORRECTED: dict[str, Analysis] = {
    **AS_CODED,
    "output_1": (male_fatality_crashes, (_P,)),
    "output_2": (charged_motorcycles, (_U, _C)),
    "output_8": (alcohol_zips_by_crash, (_P,)),
}

REPORT_TABLES = ("units", "primary_person", "charges", "damages", "endorse", "restricts")


def build_results(tables: Tables, analyses: Mapping[str, Analysis], names: Sequence[str]) -> dict[str, DataFrame]:
    """Lazy result plans for the named outputs; nothing runs yet."""
    out = {}
    for name in names:
        if name in analyses:
            fn, inputs = analyses[name]
            out[name] = fn(*(tables[t] for t in inputs))
    return out


def run_report(
    spark: SparkSession, tables: Tables, targets: Mapping[str, object], corrected: bool = False
) -> DataFrame:
    """Compute the configured outputs from ``tables`` and publish them.

    Returns one row per written output: ``output_name``, ``format`` and
    ``row_count`` (rows written).
    """
    analyses = CORRECTED if corrected else AS_CODED
    plan = validate_targets(targets, analyses)
    results = build_results(tables, analyses, [t.output_name for t in plan])
    return publish(spark, results, targets)


def load_tables(spark: SparkSession, sources: Mapping[str, object]) -> dict[str, DataFrame]:
    """Load every configured source by column name with declared types."""
    tables = {}
    for name, spec in sources.items():
        tables[ALIASES.get(name, name)] = load_source(spark, ALIASES.get(name, name), spec)
    missing = [t for t in (_U, _P, _C, _D) if t not in tables]
    if missing:
        raise KeyError(f"data_sources lacks {missing}")
    return tables


def crash_report(spark: SparkSession, config: Mapping[str, object], corrected: bool = False) -> DataFrame:
    """The whole report job for a parsed configuration.

    Text sources that several analyses read are parsed once and kept on the
    executors' disks until the report is written.
    """
    targets = config.get("data_targets") or {}
    validate_targets(targets, AS_CODED)
    sources = config.get("data_sources") or {}
    tables = load_tables(spark, sources)
    text = {ALIASES.get(name, name) for name, spec in sources.items() if source_format(spec) in ("csv", "json")}
    parsed = [tables[name].persist(StorageLevel.DISK_ONLY) for name in (_U, _P, _C) if name in text]
    try:
        return run_report(spark, tables, targets, corrected=corrected)
    finally:
        for table in parsed:
            table.unpersist()


def deduplicate_inputs(tables: Tables, editions: int | None = None) -> dict[str, DataFrame]:
    """Latest unit versions and distinct rows of persons, charges and damages.

    ``editions`` is used as in :func:`~crashlens.operators.latest_versions`.
    """
    return {
        _U: units_latest_version(tables[_U], editions),
        _P: tables[_P].distinct(),
        _C: tables[_C].distinct(),
        _D: tables[_D].distinct(),
    }


def crash_report_on_latest(
    spark: SparkSession, config: Mapping[str, object], staging_dir: str
) -> DataFrame:
    """The corrected report over de-duplicated inputs.

    The de-duplicated tables are written once, as Parquet, below
    ``staging_dir`` (a folder the cluster shares) and the ten analyses read
    them from there: the de-duplication runs once instead of once per
    analysis, and the report's lineage starts at those tables.  The four
    tables are written by concurrent jobs.
    """
    targets = config.get("data_targets") or {}
    validate_targets(targets, AS_CODED)
    tables = load_tables(spark, config.get("data_sources") or {})

    def stage(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = item
        path = f"{staging_dir.rstrip('/')}/{name}"
        write_table(df, path, "parquet")
        return name, spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=4) as pool:
        staged = dict(pool.map(stage, deduplicate_inputs(tables).items()))
    return run_report(spark, staged, targets, corrected=True)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Publish the crash report.")
    parser.add_argument("config", help="JSON job configuration")
    parser.add_argument("--corrected", action="store_true", help="use the corrected analyses")
    parser.add_argument(
        "--latest", metavar="STAGING", help="de-duplicate inputs into STAGING first (implies --corrected)"
    )
    parser.add_argument(
        "--explain", action="store_true", help="print each output's physical plan and write nothing"
    )
    args = parser.parse_args(argv)
    with open(args.config, encoding="utf-8") as fh:
        config = json.load(fh)
    validate_targets(config.get("data_targets") or {}, AS_CODED)
    if not config.get("data_sources"):
        raise KeyError("data_sources is not configured")
    from crashlens.session import build_session

    spark = build_session("crash-report")
    try:
        if args.explain:
            targets = config["data_targets"]
            tables = load_tables(spark, config["data_sources"])
            names = [t.output_name for t in validate_targets(targets, AS_CODED)]
            analyses = CORRECTED if args.corrected or args.latest else AS_CODED
            for name, df in build_results(tables, analyses, names).items():
                print(f"== {name} ==")
                df.explain("formatted")
            return 0
        if args.latest:
            summary = crash_report_on_latest(spark, config, args.latest)
        else:
            summary = crash_report(spark, config, corrected=args.corrected)
        for row in summary.collect():
            print(f"{row.output_name}\t{row.format}\t{row.row_count}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
