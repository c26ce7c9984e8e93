"""Keep the published corrected report current as extracts of all tables arrive.

Each of units, primary_person, charges and damages is read as its own
file stream.  Every micro-batch is added to that table's bronze copy as
a plain folder (see :mod:`crashlens.streaming.versioned`), and the ten outputs
of the corrected report are then republished from the bronze tables.
Outputs are written to staging folders and moved into place, so readers never see a half-written output; republishing is
serialised, so concurrent streams never interleave their writes; it waits
for batches of other tables that are being added at that moment, so that
extracts of all tables arriving together cost one report; a batch
that a republish started after its append already covers does not
trigger another one, and only outputs whose analysis reads a table that
changed are published again (all of them on a run's first publish).  Each
stream keeps its progress in its own checkpoint folder, and a restart
resumes from there.

Republishing recomputes the ten analyses over everything received so
far, which is what keeps every output exact; its cost is that of one
report run per micro-batch, so triggers should be sized accordingly.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashlens.plans.report import CORRECTED, build_results
from crashlens.schemas import TABLES
from crashlens.sinks import publish, validate_targets
from crashlens.streaming.ingest import _start, read_arrivals
from crashlens.streaming.versioned import read_batches, write_version

REFRESH_TABLES = ("units", "primary_person", "charges", "damages")


def bronze_tables(spark: SparkSession, bronze_dir: str) -> dict[str, DataFrame]:
    """Everything received so far, per table (empty tables before any arrival)."""
    return {
        name: read_batches(spark, f"{bronze_dir.rstrip('/')}/{name}", TABLES[name])
        for name in REFRESH_TABLES
    }


def republish(
    spark: SparkSession,
    bronze_dir: str,
    targets: Mapping[str, object],
    owned: set[str] | None = None,
    changed: set[str] | None = None,
) -> DataFrame:
    """Publish the corrected report over the bronze tables, atomically per output.

    With ``changed``, only the outputs whose analysis reads one of those
    tables are published again; the others already hold their answer.
    """
    plan = validate_targets(targets, CORRECTED)
    names = [t.output_name for t in plan]
    if changed is not None:
        names = [n for n in names if n in CORRECTED and changed & set(CORRECTED[n][1])]
    results = build_results(bronze_tables(spark, bronze_dir), CORRECTED, names)
    chosen = {k: v for k, v in targets.items() if k == "output_dir" or k in results}
    return publish(spark, results, chosen, atomic=True, owned=owned)


def refresh_report(
    spark: SparkSession,
    source_dirs: Mapping[str, str],
    targets: Mapping[str, object],
    bronze_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start one stream per table; each micro-batch republishes the report.

    ``source_dirs`` maps each of units, primary_person, charges and damages
    to the folder its extract files arrive in.  The target configuration is
    validated before any stream starts.  Returns the started queries; with
    ``available_now`` each stops once it has processed what has arrived.
    """
    validate_targets(targets, CORRECTED)
    lock = threading.Lock()
    owned: set[str] = set()
    # Batches appended to bronze so far, and how many of them the last
    # published report covers.  A batch whose rows a later-started publish
    # already read need not publish again.  Batches being appended are
    # waited for: each stream has one at most, and then waits itself.
    progress = {"appending": 0, "appended": 0, "published": 0, "first": True}
    # Tables appended to since the last publish began reading bronze.
    changed: set[str] = set()
    counter = threading.Condition()
    queries = []
    for name in REFRESH_TABLES:
        table_bronze = f"{bronze_dir.rstrip('/')}/{name}"

        def on_batch(batch: DataFrame, batch_id: int, name: str = name, table_bronze: str = table_bronze) -> None:
            with counter:
                progress["appending"] += 1
            try:
                write_version(batch, table_bronze, batch_id)
            except BaseException:
                with counter:
                    progress["appending"] -= 1
                    counter.notify_all()
                raise
            with counter:
                progress["appending"] -= 1
                progress["appended"] += 1
                changed.add(name)
                mine = progress["appended"]
                counter.notify_all()
            with lock:
                if progress["published"] >= mine:
                    return
                with counter:
                    counter.wait_for(lambda: not progress["appending"])
                    covered = progress["appended"]
                    tables = None if progress["first"] else set(changed)
                    changed.clear()
                try:
                    republish(spark, bronze_dir, targets, owned, tables)
                except BaseException:
                    with counter:
                        changed.update(REFRESH_TABLES if tables is None else tables)
                    raise
                progress["published"] = covered
                progress["first"] = False

        stream = read_arrivals(spark, source_dirs[name], TABLES[name], max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(on_batch).option(
            "checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}"
        )
        queries.append(_start(writer, available_now, processing_time).start())
    return queries
