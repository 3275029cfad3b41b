"""Near-duplicate detection with bottom-k sketches of word shingles.

A sketch holds a text's smallest shingle hashes under one hash function. Runs of
neighbouring sketch values key inverted lists; texts that share a run are
compared, first by what their sketches say of the union, then exactly on their
full shingle sets. Linked texts form groups.

Large groups stay cheap. Equal sets are merged before anything is compared. Each
list first compares its members with one of them only; other pairs of the list
are formed only between members that are not yet in one group, and only if a
parity vector, which bounds the size of the difference from below, allows it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm.components import connected_components
from crashframe.llm.shingles import combined, shingle_sets
from crashframe.sources.tables import load_table, written
from crashframe.sources.workspace import new_work_dir

#: Values in a sketch. At a similarity of 0.85, two longer sets share no run of four
#: among 64 values once in a hundred million times; shorter sets are kept whole and always do.
SKETCH = 64
#: Sets up to this size use runs of two values, since few of their values need agree.
SMALL_SET = 24
PARITY_WORDS = 8
#: How far below the threshold a similarity estimated from sketches may lie: five standard errors.
SLACK = 0.22

_SKETCHES = ("doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, runs array<long>, "
             "parity array<long>")


def _parity(values: np.ndarray) -> np.ndarray:
    """For each of 512 slots, whether an odd number of the values falls into it."""
    odd = np.bincount((values >> np.uint64(20)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _run_keys(values: np.ndarray, n: int) -> np.ndarray:
    """Keys of the runs of neighbouring sketch values: of four, and of two for small sets."""
    keys = [combined(values, 4)] if n > SMALL_SET * 3 // 4 else []
    if n <= SMALL_SET:
        keys.append(combined(values, 2))
    return np.unique(np.concatenate(keys)).view(np.int64)


def sketch_texts(docs: DataFrame, width: int) -> DataFrame:
    """Set size, two set digests, bottom-k sketch, run keys and parity vector of every ``(doc_id, text)``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, values in zip(frame["doc_id"], shingle_sets(frame["text"].tolist(), width)):
                least = values[:SKETCH]
                rows.append((doc_id, len(values), int(values.sum().view(np.int64)),
                             int((values * (values | np.uint64(1))).sum().view(np.int64)),
                             least.view(np.int64), _run_keys(least, len(values)), _parity(values)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "runs", "parity"])

    return docs.select("doc_id", "text").mapInPandas(run, _SKETCHES)


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [v.view(np.int64) for v in shingle_sets(frame["text"].tolist(), width)]
            yield pd.DataFrame({"node": frame["doc_id"], "values": sets})

    return docs.select("doc_id", "text").mapInPandas(run, "node long, values array<long>")


def _difference_allows(a: str, b: str, percent: int) -> Column:
    """False only if the sets surely differ too much: parity vectors differ in no more slots than the sets do in values."""
    differing = sum(F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k])) for k in range(PARITY_WORDS))
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return differing * (100 + percent) <= (100 - percent) * sizes


def _estimated(a: str, b: str) -> Column:
    """Similarity as the share of the union's smallest values that both sketches hold."""
    union = F.slice(F.array_sort(F.array_union(f"{a}.order", f"{b}.order")), 1, SKETCH)
    both = F.array_intersect(F.array_intersect(f"{a}.order", f"{b}.order"), union)
    return F.size(both) / F.greatest(F.size(union), F.lit(1))


def link_texts(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The sketches of ``docs`` and the groups ``(node, component)`` of their distinct sets.

    A set's node is the smallest id that has it. The smallest node of a group is
    not listed.
    """
    spark = docs.sparkSession
    sketches = written(spark, sketch_texts(docs, width), new_work_dir(spark, "sketches"))
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    nodes = usable.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("doc_id"))
    nodes = usable.join(nodes, ["doc_id", "n_shingles", "set_a", "set_b"], "left_semi").dropDuplicates(["doc_id"])
    # Signed order stands in for the unsigned order of the sketch: flip the sign bit.
    ordered = F.transform("sketch", lambda v: v.bitwiseXOR(F.lit(-2**63)))
    nodes = written(spark, nodes.select(F.col("doc_id").alias("node"), "n_shingles", "runs", "parity", ordered.alias("order")),
                    new_work_dir(spark, "sketches"))
    traits = nodes.select("node", "n_shingles", "parity", "order")
    postings = nodes.select("node", F.explode("runs").alias("run"))
    hubs = postings.groupBy("run").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    shared = written(spark, postings.join(hubs.select("run", "hub"), "run"), new_work_dir(spark, "sketches"))

    candidates = shared.select("node").distinct().withColumnRenamed("node", "doc_id")
    sets = written(spark, _full_sets(docs.join(candidates, "doc_id", "left_semi"), width).groupBy("node").agg(
        F.first("values").alias("values")), new_work_dir(spark, "sketches"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` that are similar enough, by estimate and then by their full sets."""
        near = pairs.join(traits.alias("x"), F.col("a") == F.col("x.node")).join(
            traits.alias("y"), F.col("b") == F.col("y.node")).where(
            _difference_allows("x", "y", percent) & (_estimated("x", "y") >= percent / 100 - SLACK)).select("a", "b")
        full = near.join(sets.select(F.col("node").alias("a"), F.col("values").alias("u")), "a").join(
            sets.select(F.col("node").alias("b"), F.col("values").alias("v")), "b")
        common = F.size(F.array_intersect("u", "v"))
        return full.where(100 * common >= percent * (F.size("u") + F.size("v") - common)).select("a", "b")

    first = written(spark, confirmed(shared.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()),
                    new_work_dir(spark, "sketches"))
    groups = connected_components(first)
    member = shared.join(groups, "node", "left").select("run", "node", F.coalesce("component", "node").alias("component"))
    mixed_runs = member.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_lists = member.join(mixed_runs.select("run"), "run").join(nodes.select("node", "n_shingles", "parity"), "node")
    rest = open_lists.alias("x").join(open_lists.alias("y"), (F.col("x.run") == F.col("y.run")) & (
        F.col("x.node") > F.col("y.node")) & (F.col("x.component") != F.col("y.component")) & _difference_allows("x", "y", percent))
    more = confirmed(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    return sketches, connected_components(first.unionByName(more))


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text, ...)``.

    Texts whose sets of ``width``-word shingles have at least ``percent`` % of their
    union in common are linked; ``component_id`` is the smallest id reachable over
    links, and that document is kept. A text of fewer words has one shingle of all
    of them. NULL texts and texts without words are linked with nothing, and rows
    without an id stay alone: their ``component_id`` is NULL and they are kept.
    Rows that share an id count as one document.
    """
    sketches, groups = link_texts(docs, width, percent)
    key = ["n_shingles", "set_a", "set_b"]
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    of_set = usable.groupBy(*key).agg(F.min("doc_id").alias("node")).join(groups, "node", "left").select(
        *key, F.coalesce("component", "node").alias("component"))
    return sketches.select("doc_id", *key).join(of_set, key, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return group_near_duplicates(load_table(spark, tables_dir, "documents").select("doc_id", "text"), width=3, percent=85)
