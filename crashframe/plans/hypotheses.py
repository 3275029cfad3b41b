"""The study's eight crash hypotheses as computed checks.

A check counts the feed by the one column that its claim is about. The report
over all claims counts by all of them at once, so it scans each feed once; the
repeated aggregation is a single shuffle that Spark reuses across branches.

| Claim | Statement | Rule |
| --- | --- | --- |
| H1 | City crashes rise around the July holiday | July lift over the mean month > 1 |
| H2 | Crashes rise at New Year (whole national feed) | December lift > 1 |
| H3 | More crashes on working days than on weekends | weekday / weekend rows > 1 |
| H4 | Alcohol or drugs lead the city causes | top first-vehicle factor is one of them |
| H5 | Crashes peak late in the evening | top hour lies in 20-23 |
| H6 | Saturday and Sunday lead | the two top days are Saturday and Sunday |
| H7 | Injury crashes are double the damage-only ones | injured / damage only >= 2 |
| H8 | Two or more vehicles is commonest, parked rarest | top and bottom involvement kinds |
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashframe.functions import day_name, hour_of_day, hour_of_hh_mm
from crashframe.operators.hypotheses import (
    both_hold,
    check_rank,
    count_ratio,
    format_figure,
    month_lift,
)
from crashframe.plans.cleaning import clean_nyc, clean_srb
from crashframe.schemas import (
    NYC,
    NYC_ALCOHOL_OR_DRUG_FACTORS,
    SRB,
    SRB_DAMAGE_ONLY,
    SRB_INJURED,
    SRB_PARKED_VEHICLE,
    SRB_TWO_OR_MORE_VEHICLES,
)
from crashframe.sources.tables import load_nyc_raw, load_srb_raw

WORKING_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday"]
WEEKEND_DAYS = ["Saturday", "Sunday"]
LATE_EVENING_HOURS = [20, 21, 22, 23]


def nyc_keys() -> dict[str, tuple[str, Column]]:
    """What the city claims count by: each key's cleaned column and expression."""
    return {
        "month": ("crash_date", F.month("crash_date")),
        "day_name": ("crash_date", day_name(F.col("crash_date"))),
        "hour": ("crash_time", hour_of_hh_mm(F.col("crash_time"))),
        "factor": ("contributing_factor_vehicle_1", F.col("contributing_factor_vehicle_1")),
    }


def srb_keys() -> dict[str, tuple[str, Column]]:
    """What the national claims count by: each key's cleaned column and expression."""
    return {
        "month": ("crash_date", F.month("crash_date")),
        "day_name": ("crash_date", day_name(F.col("crash_date"))),
        "hour": ("timestamp", hour_of_day("timestamp")),
        "damage": ("damage", F.col("damage")),
        "broj_vozila": ("broj_vozila", F.col("broj_vozila")),
    }


def _profile(cleaned: DataFrame, keys: dict[str, tuple[str, Column]]) -> DataFrame:
    counted = cleaned.select(*[value.alias(name) for name, (_, value) in keys.items()])
    return counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def nyc_profile(nyc_clean: DataFrame) -> DataFrame:
    """City row counts ``n`` per month, day name, hour and first-vehicle factor."""
    return _profile(nyc_clean, nyc_keys())


def srb_profile(srb_clean: DataFrame) -> DataFrame:
    """National row counts ``n`` per month, day name, hour, outcome and involvement."""
    return _profile(srb_clean, srb_keys())


def nyc_counts(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """City row counts by the named keys (all when none is named), reading only their columns."""
    keys = {name: key for name, key in nyc_keys().items() if not names or name in names}
    return _profile(clean_nyc(load_nyc_raw(spark, tables_dir), columns=[c for c, _ in keys.values()]), keys)


def srb_counts(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """National row counts by the named keys (all when none is named), reading only their columns."""
    keys = {name: key for name, key in srb_keys().items() if not names or name in names}
    return _profile(clean_srb(load_srb_raw(spark, tables_dir), columns=[c for c, _ in keys.values()]), keys)


#: Month claims: the month that must exceed the mean month.
LIFT_RULES = {"H1": 7, "H2": 12}
#: Ratio claims: key, values counted above and below the line, threshold, and whether meeting it is enough.
RATIO_RULES = {
    "H3": ("day_name", WORKING_DAYS, WEEKEND_DAYS, 1.0, False),
    "H7": ("damage", [SRB_INJURED], [SRB_DAMAGE_ONLY], 2.0, True),
}
#: Rank claims by end of the ranking: key, number of leading places, and the values that must hold them.
RANK_RULES = {
    ("H4", "top"): ("factor", 1, NYC_ALCOHOL_OR_DRUG_FACTORS),
    ("H5", "top"): ("hour", 1, LATE_EVENING_HOURS),
    ("H6", "top"): ("day_name", 2, WEEKEND_DAYS),
    ("H8", "top"): ("broj_vozila", 1, [SRB_TWO_OR_MORE_VEHICLES]),
    ("H8", "bottom"): ("broj_vozila", 1, [SRB_PARKED_VEHICLE]),
}


def _lift(claim: str) -> Column:
    return month_lift(F.col("month"), LIFT_RULES[claim], "n")


def _ratio(claim: str) -> Column:
    key, above, below, threshold, inclusive = RATIO_RULES[claim]
    return count_ratio(F.col(key).isin(*above), F.col(key).isin(*below), threshold, inclusive, "n")


def _figure(profile: DataFrame, figure: Column) -> DataFrame:
    return profile.agg(figure.alias("figure")).select("figure.*")


def _rank(profile: DataFrame, claim: str, end: str = "top") -> DataFrame:
    key, k, expected = RANK_RULES[claim, end]
    return check_rank(profile, key, expected, k=k, end=end, weight="n")


def _by_region(nyc: DataFrame, srb: DataFrame) -> DataFrame:
    return nyc.select(F.lit(NYC).alias("region"), "*").unionByName(srb.select(F.lit(SRB).alias("region"), "*"))


def check_july_lift_nyc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """H1: do city crashes in July exceed the mean month?"""
    return _figure(nyc_counts(spark, tables_dir, "month"), _lift("H1"))


def check_december_lift_srb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """H2: do national crashes in December exceed the mean month (whole feed)?"""
    return _figure(srb_counts(spark, tables_dir, "month"), _lift("H2"))


def check_weekday_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """H3 per region: working-day crashes / weekend crashes > 1, on real weekdays."""
    return _by_region(_figure(nyc_counts(spark, tables_dir, "day_name"), _ratio("H3")),
                      _figure(srb_counts(spark, tables_dir, "day_name"), _ratio("H3")))


def check_top_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """H4: is the most frequent first-vehicle factor alcohol or drugs?"""
    return _rank(nyc_counts(spark, tables_dir, "factor"), "H4")


def check_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """H5 per region: does the busiest hour lie in 20-23?"""
    return _by_region(_rank(nyc_counts(spark, tables_dir, "hour"), "H5"), _rank(srb_counts(spark, tables_dir, "hour"), "H5"))


def check_top_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """H6 per region: are the two busiest days Saturday and Sunday?"""
    return _by_region(_rank(nyc_counts(spark, tables_dir, "day_name"), "H6"),
                      _rank(srb_counts(spark, tables_dir, "day_name"), "H6"))


def check_injury_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """H7: are national injury crashes at least double the damage-only ones?"""
    return _figure(srb_counts(spark, tables_dir, "damage"), _ratio("H7"))


def check_involvement_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """H8: is 'two or more vehicles' the commonest national kind and 'parked vehicle' the rarest?"""
    counts = srb_counts(spark, tables_dir, "broj_vozila")
    ends = [_rank(counts, "H8", end).select(F.lit(end).alias("end"), "observed", "holds") for end in ("top", "bottom")]
    return ends[0].unionByName(ends[1])


def _figures(nyc: DataFrame, srb: DataFrame) -> DataFrame:
    """Lift and ratio claims (H1, H2, H3, H7) from one conditional aggregation per profile."""
    def judged(profile: DataFrame, region: str, figures: dict[str, tuple[Column, str]]) -> DataFrame:
        counted = profile.agg(*[figure.alias(claim) for claim, (figure, _) in figures.items()])
        return counted.select(F.inline(F.array(*[
            F.struct(F.lit(claim).alias("hypothesis"), F.lit(region).alias("region"),
                     format_figure(F.col(claim)[value]).alias("observed"), F.col(claim)["holds"].alias("holds"))
            for claim, (_, value) in figures.items()])))

    return judged(nyc, NYC, {"H1": (_lift("H1"), "lift"), "H3": (_ratio("H3"), "ratio")}).unionByName(
        judged(srb, SRB, {"H2": (_lift("H2"), "lift"), "H3": (_ratio("H3"), "ratio"), "H7": (_ratio("H7"), "ratio")}))


def _ranked_claims(spark: SparkSession, nyc: DataFrame, srb: DataFrame) -> DataFrame:
    """Rank claims (H4, H5, H6, H8) from one grouped count over both exploded profiles.

    Each profile row is exploded into one item per claim it feeds, so a single
    shuffle counts every claim's keys, a single window ranks them and a single
    aggregation gathers the observed keys.
    """

    def claim(h: str, end: str, key: Column, sort_key: Column) -> Column:
        return F.struct(F.lit(h).alias("hypothesis"), F.lit(end).alias("end"),
                        key.alias("key"), sort_key.alias("sort_key"))

    hour_text = F.col("hour").cast("string")
    hour_sort = F.lpad(hour_text, 2, "0")
    nyc_claims = F.array(
        claim("H4", "top", F.col("factor"), F.col("factor")),
        claim("H5", "top", hour_text, hour_sort),
        claim("H6", "top", F.col("day_name"), F.col("day_name")),
    )
    kind = F.col("broj_vozila")
    srb_claims = F.array(
        claim("H5", "top", hour_text, hour_sort),
        claim("H6", "top", F.col("day_name"), F.col("day_name")),
        claim("H8", "top", kind, kind),
        claim("H8", "bottom", kind, kind),
    )
    items = nyc.select(F.lit(NYC).alias("region"), "n", F.explode(nyc_claims).alias("c")).unionByName(
        srb.select(F.lit(SRB).alias("region"), "n", F.explode(srb_claims).alias("c"))
    ).select("region", "n", "c.*").where(F.col("key").isNotNull())
    counts = items.groupBy("hypothesis", "end", "region", "key", "sort_key").agg(F.sum("n").alias("n"))

    k = F.lit(1)
    expected = F.array().cast("array<string>")
    for (h, end), (_, rank_k, keys) in RANK_RULES.items():
        here = (F.col("hypothesis") == h) & (F.col("end") == end)
        k = F.when(here, F.lit(rank_k)).otherwise(k)
        expected = F.when(here, F.array(*[F.lit(str(x)) for x in keys])).otherwise(expected)
    order = F.when(F.col("end") == "top", -F.col("n")).otherwise(F.col("n"))
    rank = F.rank().over(Window.partitionBy("hypothesis", "end", "region").orderBy(order))
    observed = (
        counts.withColumn("_rank", rank)
        .where(F.col("_rank") <= k)
        .groupBy("hypothesis", "end", "region")
        .agg(F.array_sort(F.collect_list(F.struct("sort_key", "key"))).alias("keys"))
        .select(
            "hypothesis", "end", "region",
            F.array_join(F.col("keys.key"), ",").alias("observed"),
            F.forall("keys", lambda x: F.array_contains(expected, x["key"])).alias("holds"),
        )
    )
    # Every claim and region gets a row, with NULLs where there is no data.
    expected_rows = [
        ("H4", "top", NYC), ("H5", "top", NYC), ("H5", "top", SRB), ("H6", "top", NYC), ("H6", "top", SRB),
        ("H8", "top", SRB), ("H8", "bottom", SRB),
    ]
    skeleton = spark.createDataFrame(expected_rows, "hypothesis string, end string, region string")
    claims = skeleton.join(observed, ["hypothesis", "end", "region"], "left")

    def at(end: str, col: str) -> Column:
        return F.max(F.when(F.col("end") == end, F.col(col)))

    return claims.groupBy("hypothesis", "region").agg(
        F.when(F.count_if(F.col("end") == "bottom") == 0, at("top", "observed"))
        .otherwise(F.concat(at("top", "observed"), F.lit(";"), at("bottom", "observed"))).alias("observed"),
        F.when(F.count_if(F.col("end") == "bottom") == 0, at("top", "holds"))
        .otherwise(both_hold(at("top", "holds"), at("bottom", "holds"))).alias("holds"),
    )


def hypothesis_report(nyc_profile_df: DataFrame, srb_profile_df: DataFrame) -> DataFrame:
    """All eight claims as ``hypothesis, region, observed, holds``: 11 rows.

    Ratios and lifts are written rounded half up with four decimals; rank
    checks give the observed keys (ties included, sorted); H8 gives the top
    and bottom kinds joined by ``;`` and holds only when both ends hold.
    Everything is computed from the two small profiles: one aggregation per
    profile for the figures and one counting, ranking and gathering pipeline
    for all rank claims.
    """
    spark = nyc_profile_df.sparkSession
    return _figures(nyc_profile_df, srb_profile_df).unionByName(
        _ranked_claims(spark, nyc_profile_df, srb_profile_df)
    )


def hypothesis_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate all eight hypotheses over the feeds in ``tables_dir``."""
    return hypothesis_report(nyc_counts(spark, tables_dir), srb_counts(spark, tables_dir))
