"""Odds of injury and daily forecasts against plain Python and their own conditions."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashframe.plans.forecast import daily_forecast, forecast_daily_crashes
from crashframe.plans.injury_odds import DIMENSIONS, injury_odds

CLEANED = "crash_date date, crash_time string, borough string, contributing_factor_vehicle_1 string, Total_injuries int"
MONDAY = date(2022, 1, 3)


def made_up_crashes(n: int) -> list[tuple]:
    """Crashes invented for the test: rare causes, one that always injures, and rows that must be left out."""
    rng = np.random.default_rng(5)
    rows = []
    for k in range(n):
        hour, day, borough, factor = int(rng.integers(24)), int(rng.integers(7)), ["-", "Bronx", "Queens"][rng.integers(3)], f"cause {int(rng.integers(1, 9) ** 2)}"
        chance = 0.2 + 0.3 * (hour < 4) + 0.2 * (borough == "Bronx") + 0.5 * (factor == "cause 64")
        rows.append((MONDAY + timedelta(days=day), f"{hour:02}:15", borough, factor, int(rng.random() < chance) * 2))
    return rows + [(None, "10:00", "Bronx", "x", 1), (MONDAY, "24:00", "Bronx", "x", 1), (MONDAY, "10:00", "Bronx", "x", None), (MONDAY, "10:00", "Bronx", "once", 1)]


def test_odds_are_where_the_penalised_likelihood_is_flat(spark):
    got = injury_odds(spark.createDataFrame(made_up_crashes(600), CLEANED)).collect()
    weight = {(r["dimension"], r["category"]): math.log(r["odds_ratio"]) for r in got}
    assert ("factor", "x") not in weight
    for d in DIMENSIONS:
        assert abs(sum(w for (dimension, _), w in weight.items() if dimension == d)) < 1e-7
    periods = ["Ponoc", "Zora", "Jutro", "Podne", "Predvece", "Uvece"]
    rows = [((("period", periods[int(t[:2]) // 4]), ("day_name", d.strftime("%A")), ("borough", b), ("factor", f)), i > 0)
            for d, t, b, f, i in made_up_crashes(600) if d and t != "24:00" and i is not None]
    scores = np.array([sum(weight[c] for c in categories) for categories, _ in rows])
    hits = np.array([hit for _, hit in rows])
    # The intercept makes expected and found injuries equal; then each slope must be 0.
    low, high = -20.0, 20.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (low, middle) if (1 / (1 + np.exp(-scores - middle))).sum() > hits.sum() else (middle, high)
    slope = Counter()
    for (categories, hit), expected in zip(rows, 1 / (1 + np.exp(-scores - low))):
        for c in categories:
            slope[c] += expected - hit
    assert max(abs(slope[c] + w) for c, w in weight.items()) < 1e-6
    counts = Counter(c for categories, _ in rows for c in categories)
    assert {(r["dimension"], r["category"]): r["crashes"] for r in got} == counts


@pytest.mark.parametrize("injuries", [0, 3])
def test_odds_are_even_when_all_crashes_end_alike(spark, injuries):
    crashes = spark.createDataFrame([(MONDAY, "10:00", "Bronx", "a", injuries), (MONDAY, "20:00", "-", "b", injuries)], CLEANED)
    assert {r["odds_ratio"] for r in injury_odds(crashes).collect()} == {1.0}
    assert injury_odds(crashes.limit(0)).count() == 0


def calendar_of(spark, counts: dict[str, list[int]]):
    return spark.createDataFrame([(region, MONDAY + timedelta(days=k), n) for region, days in counts.items() for k, n in enumerate(days)],
                                 "region string, crash_date date, n long")


def test_forecasts_use_earlier_dates_only(spark):
    rng = np.random.default_rng(3)
    counts = [int(n) for n in rng.poisson([20 + 10 * (k % 7 == 4) for k in range(300)])]
    calendar = calendar_of(spark, {"a": counts, "b": counts[:85], "c": counts[:84]})
    changed = calendar.withColumn("n", F.when(F.col("crash_date") > F.lit(MONDAY + timedelta(days=271)), 0).otherwise(F.col("n")))
    tests = [{(r["region"], r["crash_date"]): r for r in daily_forecast(c).collect()} for c in (calendar, changed)]
    assert Counter(region for region, _ in tests[0]) == {"a": 56, "b": 56}
    for (region, day), row in tests[0].items():
        days = counts if region == "a" else counts[:85]
        at = (day - MONDAY).days
        start = len(days) - 28 if row["part"] == "test" else len(days)
        same = [n for k, n in enumerate(days) if start - 56 <= k < start and (at - k) % 7 == 0]
        assert row["usual"] == pytest.approx(sum(same) / 8)
        assert row["n"] == (days[at] if row["part"] == "test" else None)
        if row["part"] == "test":
            assert row["forecast"] == pytest.approx(tests[1][region, day]["forecast"])


def test_forecasts_do_no_worse_than_the_usual_count(spark, data_root):
    for folder in ("sf0.001", "sf0.01", "sf0.1"):
        off = defaultdict(lambda: [0.0, 0.0])
        for r in forecast_daily_crashes(spark, os.path.join(data_root, folder)).collect():
            assert r["forecast"] >= 0
            if r["part"] == "test":
                off[r["region"]][0] += abs(r["n"] - r["forecast"])
                off[r["region"]][1] += abs(r["n"] - r["usual"])
        print(folder, {region: round(a / b, 3) for region, (a, b) in off.items()})
        assert len(off) == 2 and all(a <= 1.1 * b for a, b in off.values())
