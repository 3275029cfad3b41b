"""Jobs over the city crash feed: cleaning, casualties, places, causes and hotspots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashframe.functions import (
    day_period_index,
    day_period_label,
    floor_hundredths,
    hour_of_hh_mm,
    is_decimal_text,
    is_zero_decimal,
)
from crashframe.operators.columns import drop_missing, sentinel_to_null
from crashframe.operators.frequencies import (
    preview,
    share_of_all_rows,
    share_of_known_rows,
    top_k,
    top_k_per_group,
    value_counts,
)
from crashframe.operators.latest import FILE_COL, ROW_COL, delivery_order, latest_rows, with_delivery_order
from crashframe.plans.cleaning import clean_nyc, nyc_totals_persons_only as totals_persons_only
from crashframe.schemas import MISSING_MARKER, NYC_FACTOR_COLUMNS
from crashframe.sources.tables import load_nyc_raw, written
from crashframe.sources.workspace import new_work_dir


def load_clean_nyc(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """The cleaned city table, optionally limited to the cleaned columns a job reads."""
    return clean_nyc(load_nyc_raw(spark, tables_dir), columns=columns)


def clean_nyc_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole city feed, write it as a Parquet table and return the written table.

    One output row per raw row, in a single scan-and-project stage.
    """
    cleaned = load_clean_nyc(spark, tables_dir)
    return written(spark, cleaned, new_work_dir(spark, "clean_nyc_crashes"))


def nyc_totals_persons_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city row: ``collision_id`` and totals from the persons columns alone."""
    return totals_persons_only(load_nyc_raw(spark, tables_dir))


def preview_cleaned_nyc(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` whole cleaned city rows, to inspect the cleaning."""
    return preview(load_clean_nyc(spark, tables_dir), n)


def nyc_fatalities_per_crash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per crash: its date and total fatalities (not a daily sum)."""
    return load_clean_nyc(spark, tables_dir, ["crash_date", "Total_fatalities"])


def nyc_injuries_per_crash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per crash: its date and total injuries (not a daily sum)."""
    return load_clean_nyc(spark, tables_dir, ["crash_date", "Total_injuries"])


def nyc_daily_casualties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes, injuries and fatalities per known crash date; NULL totals are skipped."""
    cleaned = load_clean_nyc(spark, tables_dir, ["crash_date", "Total_injuries", "Total_fatalities"])
    return (
        cleaned.where(F.col("crash_date").isNotNull())
        .groupBy("crash_date")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.coalesce(F.sum("Total_injuries"), F.lit(0)).cast("bigint").alias("injuries"),
            F.coalesce(F.sum("Total_fatalities"), F.lit(0)).cast("bigint").alias("fatalities"),
        )
    )


def crashes_by_borough(cleaned: DataFrame) -> DataFrame:
    """Share of crashes per borough among crashes whose borough is known (sums to 100)."""
    known = drop_missing(sentinel_to_null(cleaned.select("borough"), ["borough"]), ["borough"])
    return share_of_known_rows(known, "borough").select("borough", "n", "pct")


def nyc_crashes_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of city crashes in each borough, among crashes with a known borough."""
    return crashes_by_borough(load_clean_nyc(spark, tables_dir, ["borough"]))


def top_streets(cleaned: DataFrame, k: int = 10, skip: str = "first") -> DataFrame:
    """The most frequent cleaned on-street names, ties by name.

    ``skip='first'`` drops place 1 of the ranking whatever it is (usually the
    missing marker ``'-'``, though then the busiest street is lost when it is
    not) and returns places 2 to k + 1; ``skip='sentinel'`` leaves out the
    missing marker instead and returns places 1 to k.
    """
    if skip not in ("first", "sentinel"):
        raise ValueError("skip must be 'first' or 'sentinel'")
    streets = cleaned.select("on_street_name")
    if skip == "sentinel":
        streets = streets.where(F.col("on_street_name") != MISSING_MARKER)
    counts = value_counts(streets, "on_street_name")
    ranked = top_k(counts, "on_street_name", k=k, offset=1 if skip == "first" else 0)
    return ranked.select("on_street_name", "n", F.col("position").cast("int"))


def nyc_top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places 2 to 11 of the city on-street ranking, the missing marker ranked like any name."""
    return top_streets(load_clean_nyc(spark, tables_dir, ["on_street_name"]), 10, "first")


def nyc_top_streets_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent known city on-street names."""
    return top_streets(load_clean_nyc(spark, tables_dir, ["on_street_name"]), 10, "sentinel")


def nyc_top_streets_by_borough(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent known on-street names within each known borough."""
    cleaned = load_clean_nyc(spark, tables_dir, ["borough", "on_street_name"])
    known = cleaned.where((F.col("borough") != MISSING_MARKER) & (F.col("on_street_name") != MISSING_MARKER))
    counts = known.groupBy("borough", "on_street_name").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, "borough", "on_street_name", k)
    return ranked.select("borough", F.col("position").cast("int"), "on_street_name", "n")


def nyc_crashes_by_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all city crashes per first-vehicle contributing factor, ``'-'`` included."""
    cleaned = load_clean_nyc(spark, tables_dir, ["contributing_factor_vehicle_1"])
    out = share_of_all_rows(cleaned, "contributing_factor_vehicle_1")
    return out.select("contributing_factor_vehicle_1", "n", "pct")


def approx_distinct_streets_by_borough(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct known on-street names per cleaned borough (``'-'`` borough included).

    HyperLogLog++ sketches merge across tasks, so a borough holding most rows
    costs one small sketch per task, never a set of names.
    """
    cleaned = load_clean_nyc(spark, tables_dir, ["borough", "on_street_name"])
    street = F.when(F.col("on_street_name") != MISSING_MARKER, F.col("on_street_name"))
    return cleaned.groupBy("borough").agg(
        F.approx_count_distinct(street, rsd).cast("double").alias("streets_estimate")
    )


def nyc_hotspot_cells(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` grid cells of 0.01 degree with the most crashes.

    Cells are ``floor(100 * coordinate)`` computed exactly on the delivered
    decimal text. Rows without both readable coordinates, or at (0, 0), are
    left out.
    """
    raw = load_nyc_raw(spark, tables_dir)
    lat, lon = F.col("latitude"), F.col("longitude")
    located = raw.where(is_decimal_text(lat) & is_decimal_text(lon) & ~(is_zero_decimal(lat) & is_zero_decimal(lon)))
    cells = located.select(floor_hundredths(lat).alias("lat_cell"), floor_hundredths(lon).alias("lon_cell"))
    counts = cells.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, ["lat_cell", "lon_cell"], k=k)
    return ranked.select("lat_cell", "lon_cell", "n", F.col("position").cast("int"))


def vehicle_type_key(c) -> Column:
    """A vehicle type folded for counting: white space collapsed and trimmed, upper case."""
    return F.upper(F.trim(F.regexp_replace(c, r"(?U)[\s\x1c-\x1f]+", " ")))


def nyc_vehicle_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all city crashes per first-vehicle type, spelling variants folded together.

    ``Sedan``, ``SEDAN`` and ``Sedan `` count as ``SEDAN``; a missing type is ``'-'``.
    """
    cleaned = load_clean_nyc(spark, tables_dir, ["vehicle_type_code_1"])
    out = share_of_all_rows(cleaned, vehicle_type_key(F.col("vehicle_type_code_1")), "vehicle_type")
    return out.select("vehicle_type", "n", "pct")


def nyc_casualties_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes, injuries and fatalities per cleaned borough (``'-'`` for unknown); NULL totals skipped."""
    cleaned = load_clean_nyc(spark, tables_dir, ["borough", "Total_injuries", "Total_fatalities"])
    return cleaned.groupBy("borough").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.coalesce(F.sum("Total_injuries"), F.lit(0)).cast("bigint").alias("injuries"),
        F.coalesce(F.sum("Total_fatalities"), F.lit(0)).cast("bigint").alias("fatalities"),
    )


def nyc_casualty_rates_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Injuries and fatalities per city crash in each four-hour period, with Serbian labels.

    A crash whose total is unknown counts in ``crashes`` but neither raises nor
    lowers that rate. Rows without a readable hour are left out.
    """
    cleaned = load_clean_nyc(spark, tables_dir, ["crash_time", "Total_injuries", "Total_fatalities"])
    period = day_period_label(day_period_index(hour_of_hh_mm(F.col("crash_time"))))
    return cleaned.withColumn("period", period).where(F.col("period").isNotNull()).groupBy("period").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.coalesce(F.sum("Total_injuries"), F.lit(0)).cast("bigint").alias("injuries"),
        F.coalesce(F.sum("Total_fatalities"), F.lit(0)).cast("bigint").alias("fatalities"),
        F.avg("Total_injuries").alias("injuries_per_crash"),
        F.avg("Total_fatalities").alias("fatalities_per_crash"),
    )


def factor_pairs(cleaned: DataFrame) -> DataFrame:
    """Pairs of factors named on one crash: ``factor_a, factor_b, n, n_a, n_b, lift``.

    A crash gives at most five factors, so at most ten pairs, whatever its
    vehicles' order. One count serves the pairs, the single factors and all crashes
    with a factor (the row with neither name).
    """
    factors = F.array_sort(F.array_distinct(F.filter(F.array(*NYC_FACTOR_COLUMNS), lambda f: f != MISSING_MARKER)))

    def item(a: Column, b: Column) -> Column:
        return F.struct(a.cast("string").alias("a"), b.cast("string").alias("b"))

    nothing = F.lit(None)
    pairs = F.flatten(F.transform("factors", lambda a, i: F.transform(
        F.slice("factors", i + 2, F.size("factors")), lambda b: item(a, b))))
    items = F.concat(F.array(item(nothing, nothing)), F.transform("factors", lambda a: item(a, nothing)), pairs)
    known = cleaned.select(factors.alias("factors")).where(F.size("factors") > 0)
    counts = known.select(F.explode(items).alias("i")).groupBy("i.a", "i.b").agg(F.count(F.lit(1)).alias("n"))
    crashes = counts.where(F.col("a").isNull()).select("n").scalar()
    single = counts.where(F.col("a").isNotNull() & F.col("b").isNull())
    return (
        counts.where(F.col("b").isNotNull())
        .select(F.col("a").alias("factor_a"), F.col("b").alias("factor_b"), "n")
        .join(single.select(F.col("a").alias("factor_a"), F.col("n").alias("n_a")), "factor_a")
        .join(single.select(F.col("a").alias("factor_b"), F.col("n").alias("n_b")), "factor_b")
        .select("factor_a", "factor_b", "n", "n_a", "n_b",
                (F.col("n").cast("double") * crashes / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
    )


def nyc_factor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Causes that come together in one city crash, and how much more often than by chance."""
    return factor_pairs(load_clean_nyc(spark, tables_dir, NYC_FACTOR_COLUMNS))


def dangerous_intersections(nyc_clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pairs of crossing streets with the most people killed, then injured, then crashes.

    ``nyc_clean`` has each crash once. A pair counts whichever street a report names
    first; crashes on an unknown street, or on the same one twice, are left out.
    """
    on, cross = F.col("on_street_name"), F.col("cross_street_name")
    known = nyc_clean.where(~on.isin(MISSING_MARKER, "") & ~cross.isin(MISSING_MARKER, "") & (on != cross))
    found = known.groupBy(F.least(on, cross).alias("street_a"), F.greatest(on, cross).alias("street_b")).agg(
        F.count("*").alias("crashes"), F.coalesce(F.sum("Total_fatalities"), F.lit(0)).alias("fatalities"),
        F.coalesce(F.sum("Total_injuries"), F.lit(0)).alias("injuries"))
    order = [F.desc("fatalities"), F.desc("injuries"), F.desc("crashes"), F.asc("street_a"), F.asc("street_b")]
    return found.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "street_a", "street_b", "crashes", "fatalities", "injuries")


def nyc_dangerous_intersections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty city intersections with the most people killed and injured, each crash in its current version."""
    columns = ["collision_id", "on_street_name", "cross_street_name", "Total_fatalities", "Total_injuries", FILE_COL, ROW_COL]
    delivered = clean_nyc(with_delivery_order(load_nyc_raw(spark, tables_dir)), columns=columns)
    return dangerous_intersections(latest_rows(delivered, "collision_id", delivery_order()))
