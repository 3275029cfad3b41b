"""Physical plans: pruned scans, no Python evaluation, bounded shuffles."""

from __future__ import annotations

import os
import re

from crashframe.plans import calendar, city, hypotheses
from helpers import physical_plan


def test_calendar_scan_reads_only_needed_columns(spark, data_root):
    df = calendar.crashes_by_month(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<crash_date:string>" in plan
    assert "ReadSchema: struct<_c3:string>" in plan


def test_no_python_evaluation_in_reports(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for job in (calendar.crashes_by_period, city.nyc_top_streets, hypotheses.hypothesis_report_job):
        plan = physical_plan(job(spark, tables))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_streets_uses_take_ordered(spark, data_root):
    plan = physical_plan(city.nyc_top_streets(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_checks_read_only_their_own_column(spark, data_root):
    for job, columns in (
        (hypotheses.check_july_lift_nyc, ["crash_date"]), (hypotheses.check_december_lift_srb, ["_c3"]),
        (hypotheses.check_weekday_ratio, ["crash_date", "_c3"]), (hypotheses.check_top_days, ["crash_date", "_c3"]),
        (hypotheses.check_peak_hour, ["crash_time", "_c3"]), (hypotheses.check_injury_ratio, ["_c6"]),
        (hypotheses.check_top_factor, ["contributing_factor_vehicle_1"]), (hypotheses.check_involvement_extremes, ["_c7"]),
    ):
        read = set(re.findall(r"ReadSchema: struct<(.*?)>", physical_plan(job(spark, os.path.join(data_root, "sf0.001")))))
        assert read == {f"{c}:string" for c in columns}, job.__name__
