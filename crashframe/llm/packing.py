"""Packing documents into training sequences of one length, with little padding.

A document longer than a sequence fills whole sequences first. What is left of
the documents is cut into parts of at most a quarter of a sequence, and the parts
are shared out over as few sequences as hold them, all nearly equally full.

Sharing out is multiway differencing: every part starts as a partition of its own
over all sequences, and the two partitions with the greatest imbalance are merged,
the fullest sequences of one with the emptiest of the other, until one is left.
If a sequence then holds too much, the parts are shared out over one sequence more.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from crashframe.llm.byte_bpe import encoder
from crashframe.sources.tables import load_table

MODEL_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
#: Id that ends every document.
END_ID = 0
#: Sequences that are filled together; more of them are balanced no better, but more slowly.
BATCH_SEQUENCES = 64
#: Tokens by which full sequences differ at least; with less room than that to spare, sharing out isn't tried.
UNEVENNESS = 4
#: Characters of text that are encoded at once, besides the last text.
BATCH_CHARS = 1_000_000


def difference(sizes: np.ndarray, bins: int) -> np.ndarray:
    """The bin of every size, so that the bins' sums are nearly equal."""
    following = np.full(len(sizes), -1)
    heap = []
    for turn, k in enumerate(np.argsort(-sizes, kind="stable")):
        sums, first = np.zeros(bins, np.int64), np.full(bins, -1)
        sums[0], first[0] = sizes[k], k
        heap.append((-int(sizes[k]), turn, sums, first, first.copy()))
    for turn in range(len(sizes), 2 * len(sizes) - 1):
        # Sums fall from bin to bin, so turning one partition round sets full bins against empty ones.
        _, _, sums, first, last = heapq.heappop(heap)
        _, _, more, more_first, more_last = heapq.heappop(heap)
        sums, more_first, more_last = sums + more[::-1], more_first[::-1], more_last[::-1]
        both = (first >= 0) & (more_first >= 0)
        following[last[both]] = more_first[both]
        first, last = np.where(first >= 0, first, more_first), np.where(more_first >= 0, more_last, last)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), turn, sums - sums[-1], first[order], last[order]))
    placed = np.zeros(len(sizes), np.int64)
    for number, k in enumerate(heap[0][3] if heap else ()):
        while k >= 0:
            placed[k], k = number, following[k]
    return placed


def share_out(sizes: np.ndarray, room: int) -> np.ndarray:
    """The bin of every size in as few nearly equal bins as hold no more than ``room`` each."""
    bins = max(-(-int(sizes.sum()) // max(room - UNEVENNESS, 1)), 1)
    while True:
        placed = difference(sizes, bins)
        if len(sizes) == 0 or np.bincount(placed, sizes).max() <= room:
            return placed
        bins += 1


def cut_lengths(tokens: int, room: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, then equal parts of at most a quarter of one."""
    whole, rest = divmod(tokens, room)
    parts = -(-4 * rest // room)
    return [room] * whole + [rest // parts + (k < rest % parts) for k in range(parts)]


def _texts_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= BATCH_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def pack(docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all ``docs(doc_id, text)``, each with its place in a sequence.

    ``tokenizer`` is the definition (JSON text) of a tokenizer. A document is its
    text's ids without added special tokens, followed by ``END_ID``; a NULL text is
    an empty one. Returns ``doc_id, start, length, ids, doc_tokens, sequence_id,
    offset``, where ``ids`` holds the piece's ids as little-endian 32-bit numbers,
    ``start`` is its place in the document and ``offset`` its place in the sequence.
    Other columns are left out; repeated rows and rows without an id are packed like any other.

    Each task packs the documents that it reads, so no text moves; a task that
    runs again gives the same sequences.
    """
    columns = StructType([docs.schema["doc_id"]] + [StructField(c, LongType()) for c in ("start", "length")] + [
        StructField("ids", BinaryType())] + [StructField(c, LongType()) for c in ("doc_tokens", "sequence_id", "offset")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode: Callable[[list[str]], list[np.ndarray]] = encoder(tokenizer)
        next_id = TaskContext.get().partitionId() << 33
        done, parts, waiting = [], [], 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            values = list(zip(*pieces))
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=columns.names)

        def placed() -> Iterator[tuple]:
            nonlocal next_id
            sizes = np.array([p[2] for p in parts], np.int64)
            numbers = share_out(sizes, room)
            offsets = np.zeros(len(sizes) + 1, np.int64)
            for number, size, part in zip(numbers, sizes, parts):
                yield *part, next_id + int(number), int(offsets[number])
                offsets[number] += size
            next_id += int(numbers.max(initial=-1)) + 1

        for doc_ids, texts in _texts_in_batches(batches):
            for doc_id, ids in zip(doc_ids, encode(texts)):
                ids, start = np.append(ids, np.uint32(END_ID)).astype("<u4"), 0
                for length in cut_lengths(len(ids), room):
                    piece = (doc_id, start, length, ids[start:start + length].tobytes(), len(ids))
                    start += length
                    if length == room:
                        done.append((*piece, next_id, 0))
                        next_id += 1
                    else:
                        parts.append(piece)
                        waiting += length
                if waiting >= BATCH_SEQUENCES * room:
                    done += placed()
                    parts, waiting = [], 0
            if done:
                yield rows(done)
                done = []
        if parts:
            yield rows(list(placed()))

    types = [to_arrow_type(field.dataType) for field in columns]
    return docs.select("doc_id", "text").mapInArrow(run, columns)


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of every document of ``documents`` stand in packed sequences, with a checksum of each piece.

    The tokenizer's folder defaults to ``TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), encoding="utf-8") as f:
        tokenizer = f.read()
    pieces = pack(load_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
