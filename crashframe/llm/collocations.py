"""Phrases of words that stand together more often than their parts do, per language.

Only windows of the longest length are counted, one for every word: the word with
those that follow it, padded where a piece of text ends. A rollup over the window's
columns then adds up the counts of all shorter phrases, since every phrase is the
beginning of the windows that start with it.

Most windows hold a pair of neighbours too rare to be in any result. One pass before
counts neighbouring pairs by their hash, and windows end where such a pair would
follow. The frequent pairs are kept as a bitmap of bounded size: where two hashes
share a bit, a window is longer than it need be, and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashframe.sources.tables import load_table, written
from crashframe.sources.workspace import new_work_dir

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
#: A phrase is left out if a longer one around it has at least this share (%) of its occurrences.
ABSORBED = 80
SCORE_UNIT = 2_000_000
UNKNOWN = "und"

#: Words that a task counts at a time.
BLOCK_WORDS = 4_000_000
#: Bits for each frequent pair, up to a bitmap of 16 MB.
BITS_PER_PAIR = 16
MAX_BITS = 1 << 27
SEGMENT_BITS = 1 << 20

_WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
# A-Z become a-z, a tab a blank, and what ends a piece a line feed. Other bytes, those of longer characters too, stay.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_TIDY = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _ENDS, bytes(range(97, 123)) + b" " + b"\n" * len(_ENDS))


class _Words(dict):
    """Numbers for words from 1 on and a hash for each number; the end of a piece is 0, nothing is -1."""

    def __init__(self):
        super().__init__({b"": -1, b"\n": 0})
        self.names, self.hashes = [b""], [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray, _Words]]:
    """``(group, numbers, words)`` of the texts of one group at a time; a 0 ends a piece."""
    waiting: dict[bytes, list[np.ndarray]] = {}
    words, size = _Words(), 0
    for batch in batches:
        for group, text in zip(batch.column(0), batch.column(1)):
            parts = text.as_py().translate(_TIDY).replace(b"\n", b" \n ").split(b" ")
            numbers = np.fromiter(map(words.__getitem__, parts), np.int32, len(parts))
            waiting.setdefault(group.as_py(), []).extend((numbers[numbers >= 0], np.zeros(1, np.int32)))
            size += len(parts)
            if size >= BLOCK_WORDS:
                yield from ((g, np.concatenate(n), words) for g, n in waiting.items())
                waiting, words, size = {}, _Words(), 0
    yield from ((g, np.concatenate(n), words) for g, n in waiting.items())


def _pair_hashes(group: bytes, numbers: np.ndarray, words: _Words) -> np.ndarray:
    """A hash of every entry with the next one; one value less than there are entries."""
    hashes = np.array(words.hashes, np.uint64)[numbers]
    mixed = (hashes[:-1] ^ np.uint64(xxhash.xxh3_64_intdigest(group))) * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _grouped_texts(docs: DataFrame, group: str) -> DataFrame:
    text = F.col("text").cast("binary").alias("text")
    return docs.where(F.col("text").isNotNull()).select(
        F.coalesce(F.col(group).cast("string"), F.lit(UNKNOWN)).cast("binary").alias("name"), text)


def frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """Bitmap of the hashes of all neighbouring pairs that occur ``min_count`` times or more in one group."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, numbers, words in _blocks(batches):
            hashes = _pair_hashes(group, numbers, words)[(numbers[:-1] > 0) & (numbers[1:] > 0)]
            pairs, n = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    def segment(key: tuple, places: pa.Table) -> pa.Table:
        bits = np.zeros(SEGMENT_BITS, bool)
        bits[places["bit"].to_numpy() % SEGMENT_BITS] = True
        return pa.table({"segment": [key[0].as_py()], "bits": [np.packbits(bits).tobytes()]})

    spark = texts.sparkSession
    pairs = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = written(spark, pairs.where(F.col("n") >= min_count).select("pair"), new_work_dir(spark, "collocations"))
    size = min(max(1 << (BITS_PER_PAIR * pairs.count()).bit_length(), SEGMENT_BITS), MAX_BITS)
    places = pairs.select(F.pmod("pair", F.lit(size)).alias("bit")).distinct()
    segments = places.groupBy(F.floor(F.col("bit") / SEGMENT_BITS).alias("segment")).applyInArrow(
        segment, "segment long, bits binary")
    bitmap = np.zeros(size // 8, np.uint8)
    for row in segments.toLocalIterator():
        start = row["segment"] * SEGMENT_BITS // 8
        bitmap[start:start + SEGMENT_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def lead_windows(texts: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """``name, w1, ..., n``: counted windows of each word with the next ones, NULL after the end of a piece or a rare pair.

    A window may come in several rows, one for each block of text.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for group, numbers, words in _blocks(batches):
            places = _pair_hashes(group, numbers, words) & np.uint64(8 * len(bits) - 1)
            joined = (numbers[:-1] > 0) & (numbers[1:] > 0) & (
                (bits[places >> np.uint64(3)] >> (7 - (places & np.uint64(7))).astype(np.uint8)) & 1 > 0)
            alone = np.bincount(numbers[:-1][~joined], minlength=len(words.names))
            alone[0] = 0
            at = np.flatnonzero(joined)
            window, going = [numbers[at], numbers[at + 1]], np.ones(len(at), bool)
            joined = np.append(joined, np.zeros(LONGEST, bool))
            padded = np.append(numbers, np.zeros(LONGEST, np.int32))
            for k in range(2, LONGEST):
                going &= joined[at + k - 1]
                window.append(np.where(going, padded[at + k], 0))
            order = np.lexsort(window[::-1])
            window = [w[order] for w in window]
            starts = np.flatnonzero(np.append(True, np.any([w[1:] != w[:-1] for w in window], axis=0))) if len(at) else at
            counted = np.diff(np.append(starts, len(at)))
            single = np.flatnonzero(alone)
            names = pa.array(words.names, pa.binary())
            columns = [np.append(single, window[0][starts])] + [
                np.append(np.zeros(len(single), np.int64), w[starts]) for w in window[1:]]
            n = np.append(alone[single], counted)
            for start in range(0, len(n), 100_000):
                rows = slice(start, start + 100_000)
                found = [names.take(pa.array(c[rows], mask=c[rows] == 0)).cast(pa.string()) for c in columns]
                name = pa.array([group.decode()] * len(n[rows]))
                yield pa.RecordBatch.from_arrays([name, *found, pa.array(n[rows])], names=["name", *_WORDS, "n"])

    return texts.mapInArrow(count, "name string, " + "".join(f"{w} string, " for w in _WORDS) + "n long")


def phrase_counts(windows: DataFrame, min_count: int) -> DataFrame:
    """``name, words, n`` for every phrase of one word or more that occurs ``min_count`` times, and for no words (all words)."""
    level = F.grouping_id()
    sums = windows.rollup("name", *_WORDS).agg(F.sum("n").alias("n"), level.alias("level"))
    words = F.array_compact(F.array(*_WORDS))
    # Of the columns that a row is not summed over, a padded one means a shorter phrase, which has its own row.
    length = F.lit(LONGEST) - F.bit_count("level")
    counts = sums.where((F.col("level") < 2**LONGEST) & (F.size(words) == length))
    return counts.where((F.col("n") >= min_count) | (length == 0)).select("name", words.alias("words"), "n")


def _whole(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(20,0)")


def mine_phrases(docs: DataFrame, group: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of every ``group``, by how firmly their parts hold together.

    Words are lower-cased (A-Z) and parted by blanks and tabs; phrases don't cross
    ``. , ; : ! ?`` or line breaks. ``a`` counts a phrase, ``l`` and ``r`` its two parts
    where it is cut most easily, and ``score`` is 2,000,000 a / (l + r), rounded down.
    A phrase is left out if a longer one that holds it occurs at least 80% as often.
    ``n`` counts all words of the group. Returns ``<group>, rank, phrase, a, l, r, n, score``;
    equal scores rank by ``a``, then by phrase. Rows without a group count as ``und``, NULL texts
    as empty, and repeated rows each time. Other columns are left out.
    """
    spark = docs.sparkSession
    texts = _grouped_texts(docs, group)
    windows = lead_windows(texts, frequent_pairs(texts, min_count))
    counts = written(spark, phrase_counts(windows, min_count), new_work_dir(spark, "collocations"))
    phrases = counts.where(F.size("words") > 1).select("name", "words", F.col("n").alias("a"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("name", "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("first"),
                       F.slice("words", F.col("k") + 1, F.size("words")).alias("rest"))
    cuts = cuts.join(counts.select("name", F.col("words").alias("first"), F.col("n").alias("l")), ["name", "first"]).join(
        counts.select("name", F.col("words").alias("rest"), F.col("n").alias("r")), ["name", "rest"])
    score = F.call_function("div", _whole("a") * SCORE_UNIT, _whole("l") + _whole("r")).cast("long")
    scored = cuts.groupBy("name", "words").agg(
        F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    length = F.size("words")
    inner = phrases.select("name", "words", "a", F.explode(F.sequence(F.lit(2), length - 1)).alias("size")).where(
        length > 2).select("name", "words", "a", "size", F.explode(F.sequence(F.lit(1), length - F.col("size") + 1)).alias("at"))
    around = inner.groupBy("name", F.slice("words", F.col("at"), F.col("size")).alias("words")).agg(F.max("a").alias("around"))
    kept = scored.join(around, ["name", "words"], "left").where(
        F.col("around").isNull() | (_whole("around") * 100 < _whole("a") * ABSORBED))

    phrase = F.array_join("words", " ").alias("phrase")
    order = Window.partitionBy("name").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("name", phrase, "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where(F.size("words") == 0).select("name", "n")
    return ranked.join(totals, "name").select(
        F.col("name").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The firmest phrases of every language of ``documents``."""
    return mine_phrases(load_table(spark, tables_dir, "documents").select("text", "lang"))
