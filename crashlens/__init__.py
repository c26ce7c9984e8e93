"""crashlens: road-collision analytics on Spark.

The package reads raw crash-report extracts (units, persons, charges,
damaged property, licence endorsements and restrictions), answers a fixed
set of safety questions about them as lazy DataFrame plans, and publishes
the answers as CSV, Parquet, ORC or JSON.  Every analysis is built from
built-in Spark operators so that Catalyst can prune columns, push filters
into the scan and pick join strategies at run time.

Sub-packages
------------
``sources``    reading the tables (Parquet, headed or header-less CSV,
               quarantine of malformed lines, named-table manifests)
``sinks``      writing results and publishing a configured report
``functions``  column expressions shared by the analyses (licence
               validity, damage levels, speed charges)
``operators``  reusable relational building blocks (rank cut-offs,
               positions, latest versions, estimated distinct counts)
``plans``      the analyses, conformed tables and report jobs
``streaming``  incremental ingest and continuously refreshed results
"""

__version__ = "0.1.0"
