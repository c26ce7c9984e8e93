"""Estimated counts stay within 5% of the exact count and are exact when small."""

from pyspark.sql import functions as F

from crashlens.operators import estimated_distinct, estimated_distinct_per_group
from crashlens.plans import analyses as A
from crashlens.plans import approx as X
from crashlens.sources import read_table


def test_estimates_per_group_are_close_and_small_groups_exact(spark):
    # Made-up groups: one of 50 000 distinct values, one of 100, one of 1 and a NULL group.
    big = spark.range(50_000).select(F.lit("big").alias("g"), F.col("id").alias("v"))
    small = spark.range(100).select(F.lit("small").alias("g"), F.col("id").alias("v"))
    tiny = spark.range(3).select(F.lit("tiny").alias("g"), F.lit(7).cast("long").alias("v"))
    nulls = spark.range(10).select(F.lit(None).cast("string").alias("g"), F.col("id").alias("v"))
    df = big.unionByName(small).unionByName(tiny).unionByName(nulls)
    got = {r.g: r.est for r in estimated_distinct_per_group(df, "g", "v", "est").collect()}
    assert set(got) == {"big", "small", "tiny", None}
    assert abs(got["big"] - 50_000) <= 0.05 * 50_000
    assert (got["small"], got["tiny"], got[None]) == (100.0, 1.0, 10.0)


def test_global_estimate_exact_when_small_and_close_when_large(spark):
    small = spark.range(90).select((F.col("id") % 45).alias("a"), (F.col("id") % 2).alias("b"))
    assert estimated_distinct(small, ["a", "b"], "n").first()["n"] == 90.0
    large = spark.range(200_000).select((F.col("id") % 120_000).alias("a"))
    assert abs(estimated_distinct(large, ["a"], "n").first()["n"] - 120_000) <= 6_000


def test_approx_queries_against_exact_versions(spark, data_root):
    folder = f"{data_root}/sf0.01"
    units = read_table(spark, folder, "units")
    persons = read_table(spark, folder, "primary_person")
    charges = read_table(spark, folder, "charges")
    exact_states = {
        r.VEH_LIC_STATE_ID: r.n
        for r in units.groupBy("VEH_LIC_STATE_ID").agg(F.count_distinct("CRASH_ID").alias("n")).collect()
    }
    est_states = {r.VEH_LIC_STATE_ID: r.ESTIMATED_CRASHES for r in X.approx_crashes_per_state(units).collect()}
    assert set(est_states) == set(exact_states)
    for state, n in exact_states.items():
        assert abs(est_states[state] - n) <= 0.05 * n if n > 100 else est_states[state] == n
    hnr = A.licensed_hit_and_run(units, persons).first()[0]
    assert abs(X.approx_hit_and_run_units(units, persons).first()[0] - hnr) <= max(0.05 * hnr, 0)
    moto = A.charged_motorcycles(units, charges).first()[0]
    assert abs(X.approx_charged_motorcycles(units, charges).first()[0] - moto) <= max(0.05 * moto, 0)
