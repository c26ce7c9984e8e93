"""Plan checks: lazy building, built-in operators only, no cross products."""

import pytest

from crashlens.plans import analyses as A
from crashlens.plans import conformed as C
from crashlens.plans import steps as S
from crashlens.sources import read_crash_tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_crash_tables(spark, f"{data_root}/sf0.001")


def _plans(t):
    u, p, c, d = t["units"], t["primary_person"], t["charges"], t["damages"]
    return {
        "speeding_makes": A.speeding_makes(u, p, c),
        "top_state_no_female": A.top_state_no_female(u, p),
        "airbag_fatality_makes": A.airbag_fatality_makes(p, u),
        "insured_high_damage": A.insured_high_damage(u, d),
        "top_ethnicity_per_body_style": A.top_ethnicity_per_body_style(u, p),
        "crash_units_left": S.crash_units_left(u, p),
        "unit_summary": C.unit_summary(u, p, c, d),
        "crash_summary": C.crash_summary(u, p, c, d),
    }


def test_building_plans_starts_no_job(spark, tables):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    _plans(tables)
    assert set(tracker.getJobIdsForGroup(None)) == before


@pytest.mark.parametrize(
    "name",
    [
        "speeding_makes",
        "top_state_no_female",
        "airbag_fatality_makes",
        "insured_high_damage",
        "top_ethnicity_per_body_style",
        "crash_units_left",
        "unit_summary",
        "crash_summary",
    ],
)
def test_plan_uses_no_python_or_cross_product(tables, name):
    plan = _plans(tables)[name]._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan


def test_filters_reach_the_scan(tables):
    plan = S.speeding_charge_rows(tables["charges"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(CHARGE), StringContains(CHARGE,SPEED)]" in plan
    plan = S.units_in_states(tables["units"])._jdf.queryExecution().executedPlan().toString()
    assert "In(VEH_LIC_STATE_ID" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,UNIT_NBR:int,VEH_LIC_STATE_ID:string>" in plan


@pytest.fixture
def no_broadcasts_by_size(spark):
    """Plans as for large tables on both sides."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("job", [A.speeding_makes, S.units_in_top_charge_states])
def test_units_do_not_travel_by_label(tables, no_broadcasts_by_size, job):
    extra = [tables["primary_person"]] if job is A.speeding_makes else []
    plan = job(tables["units"], *extra, tables["charges"])._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if not any(x in line for x in ("- Project ", "- Filter ", "- Generate "))]
    for step, below in zip(steps, steps[1:]):
        if "hashpartitioning(VEH_LIC_STATE_ID" in step or "hashpartitioning(VEH_COLOR_ID" in step:
            assert "Aggregate" in below or "Window" in below or "Exchange" in below, step
    if job is A.speeding_makes:
        assert sum("FileScan" in step and "CHARGE:string" in step for step in steps) == 1


def test_reports_on_current_units_read_few_columns(tables):
    plan = C.state_casualty_report(tables["units"])._jdf.queryExecution().executedPlan().toString()
    assert "VEH_LIC_STATE_ID:string" in plan
    assert "VIN" not in plan and "VEH_MOD_ID" not in plan
