"""Jobs over the national crash feed: cleaning, outcomes, involvement and places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashframe.functions import day_period_index, day_period_label, hour_of_day
from crashframe.operators.frequencies import (
    distinct_values,
    grouped_value_counts,
    preview,
    share_of_all_rows,
    top_k,
)
from crashframe.plans.cleaning import clean_srb
from crashframe.schemas import SRB_INJURED, SRB_KILLED
from crashframe.sources.tables import load_srb_raw, written
from crashframe.sources.workspace import new_work_dir


def load_clean_srb(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """The cleaned national table, optionally limited to the cleaned columns a job reads."""
    return clean_srb(load_srb_raw(spark, tables_dir), columns=columns)


def clean_srb_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole national feed, write it as a Parquet table and return the written table."""
    cleaned = load_clean_srb(spark, tables_dir)
    return written(spark, cleaned, new_work_dir(spark, "clean_srb_crashes"))


def preview_cleaned_srb(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` cleaned national rows with the smallest id, NULL ids last."""
    return preview(load_clean_srb(spark, tables_dir), n, [F.col("id").asc_nulls_last()])


def srb_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct vehicle-involvement texts as delivered, NULL included."""
    return distinct_values(load_clean_srb(spark, tables_dir, ["broj_vozila"]), "broj_vozila")


def srb_crashes_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all national crashes per outcome; NULL outcomes stay in the denominator."""
    return share_of_all_rows(load_clean_srb(spark, tables_dir, ["damage"]), "damage").select("damage", "n", "pct")


def srb_crashes_by_involvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all national crashes per kind of involvement (a category, not a number)."""
    out = share_of_all_rows(load_clean_srb(spark, tables_dir, ["broj_vozila"]), "broj_vozila")
    return out.select("broj_vozila", "n", "pct")


def srb_severity_by_involvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts per kind of involvement, with each kind's outcome shares summing to 100."""
    counts = grouped_value_counts(load_clean_srb(spark, tables_dir, ["damage", "broj_vozila"]), "broj_vozila", "damage")
    kind_total = F.sum("n").over(Window.partitionBy("broj_vozila"))
    return counts.select(
        "broj_vozila", "damage", "n", (F.col("n").cast("double") * 100 / kind_total).alias("pct_of_kind")
    )


def srb_top_municipalities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` (directorate, municipality) pairs with most crashes after name normalization."""
    cleaned = load_clean_srb(spark, tables_dir, ["policijska_uprava", "opstina"]).where(F.col("opstina").isNotNull())
    counts = cleaned.groupBy("policijska_uprava", "opstina").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, ["policijska_uprava", "opstina"], k=k)
    return ranked.select(F.col("position").cast("int"), "policijska_uprava", "opstina", "n")


def srb_crashes_by_directorate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all national crashes per police directorate, names normalized.

    One directorate may hold a third of all rows; the count aggregates
    partially in every task, so that directorate never gathers in one task.
    """
    out = share_of_all_rows(load_clean_srb(spark, tables_dir, ["policijska_uprava"]), "policijska_uprava")
    return out.select("policijska_uprava", "n", "pct")


def srb_outcome_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Injury and fatal crashes, and their share of all crashes, in each four-hour period."""
    cleaned = load_clean_srb(spark, tables_dir, ["timestamp", "damage"]).where(F.col("timestamp").isNotNull())
    period = day_period_label(day_period_index(hour_of_day("timestamp")))
    counts = cleaned.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count_if(F.col("damage") == SRB_INJURED).alias("injury_crashes"),
        F.count_if(F.col("damage") == SRB_KILLED).alias("fatal_crashes"),
    )
    return counts.select("*", (F.col("injury_crashes") * 100.0 / F.col("crashes")).cast("double").alias("injury_pct"),
                         (F.col("fatal_crashes") * 100.0 / F.col("crashes")).cast("double").alias("fatal_pct"))
