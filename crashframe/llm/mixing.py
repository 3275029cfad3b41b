"""Mixing sources to target weights by a min-cost flow over membership patterns.

Documents that belong to the same set of sources are interchangeable, so the
corpus is reduced to one row per membership pattern. A flow then routes words
from patterns to source quotas; taking a pattern's words again costs more each
time, so repeats are spread thinly. Only then are documents chosen, in the order
of a seeded hash.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashframe.llm.text import named_back, set_apart, word_count
from crashframe.sources.tables import load_table, written
from crashframe.sources.workspace import new_work_dir

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Slices of the hash order in which a pattern's words are summed first.
SLICES = 4096


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share all words among the sources by weight, none above ``max_repeats`` times its own size.

    Weights repeat over the sources in code-point order, NULL last. What a capped
    source cannot take goes to the others by weight, until none is above its cap.
    """
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    rest, open_names = float(sum(sizes.values())), names
    while open_names:
        unit = rest / sum(weight[s] for s in open_names)
        full = [s for s in open_names if unit * weight[s] > max_repeats * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_names}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            rest -= targets[s]
        open_names = [s for s in open_names if s not in targets]
    return targets


def overlapping_groups(patterns: Iterable[tuple]) -> list[list[tuple]]:
    """The patterns in groups that have no source in common."""
    leader: dict[str | None, str | None] = {}

    def lead(source: str | None) -> str | None:
        while leader.setdefault(source, source) != source:
            leader[source] = source = leader[leader[source]]
        return source

    patterns = list(patterns)
    for first, *others in patterns:
        for source in others:
            leader[lead(source)] = lead(first)
    groups = defaultdict(list)
    for pattern in patterns:
        groups[lead(pattern[0])].append(pattern)
    return list(groups.values())


def route_words(patterns: dict[tuple, int], quotas: dict[str | None, int], max_repeats: int = MAX_REPEATS) -> dict[tuple, int]:
    """Words to take from each membership pattern so that quotas fill at the least cost of repetition.

    The k-th time that a pattern's words are taken costs k - 1 a word. Sources that
    share no document don't affect each other: each such group has a flow of its
    own, and a source that shares none at all fills its quota from its own words.
    """
    taken: dict[tuple, int] = {}
    for group in overlapping_groups(patterns):
        if len(group) == 1 and len(group[0]) == 1:
            taken[group[0]] = min(quotas[group[0][0]], max_repeats * patterns[group[0]])
        else:
            taken |= _flow({p: patterns[p] for p in group}, {s: quotas[s] for p in group for s in p}, max_repeats)
    return taken


def _flow(patterns: dict[tuple, int], quotas: dict[str | None, int], max_repeats: int) -> dict[tuple, int]:
    """Cheapest flow from a start node through patterns and sources to an end node; each step fills a cheapest path."""
    start, end = "start", "end"
    capacity: dict[tuple, int] = {}
    cost: dict[tuple, int] = {}
    links = defaultdict(set)

    def connect(a, b, room: int, price: int) -> None:
        capacity[a, b], capacity[b, a] = room, 0
        cost[a, b], cost[b, a] = price, -price
        links[a].add(b)
        links[b].add(a)

    for pattern, size in patterns.items():
        for k in range(max_repeats):
            connect(start, ("pass", k, pattern), size, k)
            connect(("pass", k, pattern), ("pattern", pattern), size, 0)
        for source in set(pattern):
            connect(("pattern", pattern), ("source", source), size * max_repeats, 0)
    for source, quota in quotas.items():
        connect(("source", source), end, quota, 0)
    while True:
        best, came, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for b in links[a]:
                if capacity[a, b] > 0 and best[a] + cost[a, b] < best.get(b, float("inf")):
                    best[b], came[b] = best[a] + cost[a, b], a
                    queue.append(b)
        if end not in came:
            break
        path, node = [], end
        while node != start:
            path.append((came[node], node))
            node = came[node]
        sent = min(capacity[edge] for edge in path)
        for a, b in path:
            capacity[a, b] -= sent
            capacity[b, a] += sent
    return {p: sum(capacity[("pass", k, p), start] for k in range(max_repeats)) for p in patterns}


def mix(docs: DataFrame, members: str = "members", weights=WEIGHTS, max_repeats: int = MAX_REPEATS,
        seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``taken``, and for each of its sources in sorted order ``targets`` and ``source_sizes``.

    ``members`` is an array of the sources that a document belongs to (a NULL
    entry is the unnamed source; a NULL or empty array counts as only that). Size
    is the number of words; ``taken`` is a multiple of it, at most ``max_repeats``
    times. Each pattern's first documents in hash order are taken once more than
    the rest, so its sum is within one document of the flow's answer. Equal rows
    share a place in that order and may swap their takes; otherwise reruns agree.
    Columns with the new names are replaced. One row per set of sources that occurs
    together passes through the driver.
    """
    spark = docs.sparkSession
    docs, names = set_apart(docs, "doc_id", "text", members)
    named = F.array_sort(F.array_distinct(F.col(members)))
    pattern = F.when(F.coalesce(F.size(members), F.lit(0)) > 0, named).otherwise(F.array(F.lit(None).cast("string")))
    order = F.xxhash64("doc_id", F.lit(seed))
    sized = docs.select("*", word_count(F.col("text")).alias("size"), pattern.alias("_pattern"), order.alias("_order"))
    sized = sized.withColumn("_slice", F.pmod(F.shiftright("_order", 32), F.lit(SLICES)).cast("int"))

    sums = sized.groupBy("_pattern", "_slice").agg(F.sum("size").alias("words"))
    sums = written(spark, sums, new_work_dir(spark, "mixing"))
    found = sums.groupBy("_pattern").agg(F.sum("words").alias("words")).collect()
    patterns = {tuple(r["_pattern"]): r["words"] for r in found}
    sizes: dict[str | None, int] = defaultdict(int)
    for p, words in patterns.items():
        for source in p:
            sizes[source] += words
    targets = source_targets(sizes, weights, max_repeats)
    total, whole = sum(patterns.values()), sum(sizes.values())
    # Shared documents count in each of their sources; the mix as a whole keeps the corpus's size.
    targets = {s: t * total / whole if whole else 0.0 for s, t in targets.items()}
    taken = route_words(patterns, {s: round(t) for s, t in targets.items()}, max_repeats)
    plan = spark.createDataFrame(
        [(list(p), taken[p] // max(words, 1), taken[p] - taken[p] // max(words, 1) * words, [targets[s] for s in p],
          [sizes[s] for s in p]) for p, words in patterns.items()],
        "_pattern array<string>, _times long, _more long, targets array<double>, source_sizes array<long>")
    # Stored, the plan has a known size: Spark sends it to all tasks only if it is small.
    plan = written(spark, plan, new_work_dir(spark, "mixing"))

    running = Window.partitionBy("_pattern").orderBy("_slice")
    before = sums.select("_pattern", "_slice", (F.sum("words").over(running) - F.col("words")).alias("_before"))
    # An array with a NULL entry equals itself as a join key, as groups do.
    placed = sized.join(before, ["_pattern", "_slice"]).join(plan, "_pattern")
    within = Window.partitionBy("_pattern", "_slice").orderBy("_order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_before") + F.sum("size").over(within) - F.col("size") / 2
    times = F.col("_times") + F.when(middle < F.col("_more"), 1).otherwise(0)
    own = named_back(names, "size", "taken", "targets", "source_sizes")
    return placed.select(*own, "size", (times * F.col("size")).alias("taken"), "targets", "source_sizes")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document of ``documents``."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mix(docs.withColumn("members", F.array("source")))
    return mixed.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), "taken")
