"""Preparation of a training corpus in five stages, each a Spark job over what the one before kept.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which
:func:`run` writes as Parquet and reads back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm import decontamination, language_id, mixing, near_dedup, suffix_dedup
from crashframe.sources.tables import load_table, written
from crashframe.sources.workspace import new_work_dir

#: Bytes that a passage must share with an earlier document to be cut: some 35 to 40 words.
PASSAGE_BYTES = 200


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language; a missing ``lang`` is filled in.

    If no document names its language there is nothing to learn from: then only
    texts that are NULL or have no letter go, and ``lang`` stays NULL.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(language_id.LETTERS))
    judged = language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group whose texts share 80% of their five-word shingles."""
    dropped = near_dedup.group_near_duplicates(docs, width=5, percent=80).where(~F.col("kept"))
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; a document of which nothing is left goes."""
    cut = suffix_dedup.cut_repeats(docs, PASSAGE_BYTES, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    rest = cut.where((F.col("n_removed") == 0) | (F.octet_length("kept") > 0)).withColumn("text", text)
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    return decontamination.remove_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that the sources meet their target weights; ``taken`` counts words, repeats included."""
    mixed = mixing.mix(docs.withColumn("members", F.array("source")))
    return mixed.where("taken > 0").select(*docs.columns, "size", "taken")


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), new_work_dir(spark, "corpus"))
    return docs
