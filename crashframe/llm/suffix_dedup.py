"""Removal of byte strings that already start in an earlier document.

The suffixes of all texts are sorted to a fixed depth without ever being in one
place: they go to buckets, and one bucket at a time is sorted. Long ties within a
bucket are settled by ranks, computed beforehand, of the suffixes at a difference
cover of its positions, so memory is bounded by the size of a bucket.

Equal strings share a bucket because it is chosen by a short sample inside them that
depends on content alone. A string whose sample stands in one document only ties
with nothing and stays out of the buckets. One common to many documents reaches its
bucket once per block of documents, not once per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from crashframe.llm.shingles import mixed
from crashframe.llm.text import named_back, set_apart
from crashframe.sources.tables import load_table

LENGTH = 50
#: Bytes of a sample. Shorter samples repeat by chance, longer ones lie closer together.
SAMPLE = 20
#: Bytes of text in a block of documents and, on average, behind a bucket of suffixes.
BLOCK_BYTES = 8 << 20
#: Bytes that one numpy pass works on; positions in it fit into PLACE_BITS.
PASS_BYTES = 1 << 19
PLACE_BITS = np.uint64(20)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
_NO_ID = np.iinfo(np.int64).max


def rolling_hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive bytes, built from hashes of 1, 2, 4, ... bytes."""
    part, size, factor = _VALUES[raw], 1, np.array([_FACTOR])  # arrays of one wrap around silently
    total, done, shift = None, 0, np.array([1], np.uint64)
    while True:
        if width & size:
            if total is None:
                total = part
            else:
                n = len(raw) - done - size + 1
                total = part[:n] * shift + total[size:size + n]
            done, shift = done + size, shift * factor
        if done == width:
            return mixed(total)
        part = part[:-size] * factor + part[size:]
        size, factor = 2 * size, factor * factor


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return values if size == width else np.minimum(values[:size - width], values[width - size:])


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts in passes of ``(text, offset, bytes)``; a long text comes in parts that overlap by ``length - 1``."""
    batch, size = [], 0
    for k, text in enumerate(texts):
        for offset in range(0, max(len(text) - length + 1, 0), PASS_BYTES):
            piece = text[offset:offset + PASS_BYTES + length - 1]
            if size + len(piece) > 2 * PASS_BYTES - length and batch:
                yield batch
                batch, size = [], 0
            batch.append((k, offset, piece))
            size += len(piece)
    if batch:
        yield batch


def sampled_runs(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring strings of ``length`` bytes that share a sample: ``text, start, count, sample, from, raw``.

    The sample of a string is its ``SAMPLE`` bytes with the least hash, the first
    of equals, so equal strings agree on it wherever they stand. ``from`` is the
    run's place in ``raw``, the bytes of the pass.
    """
    span = length - SAMPLE + 1
    for batch in _pieces(texts, length):
        raw = np.frombuffer(b"".join(p for _, _, p in batch), np.uint8)
        hashes = rolling_hashes(raw, SAMPLE)
        placed = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        anchor = (_lowest(placed, span) & np.uint64((1 << 20) - 1)).astype(np.int64)
        ends = np.cumsum([len(p) for _, _, p in batch])
        begins = np.concatenate([[0], ends[:-1]])
        piece = np.repeat(np.arange(len(batch)), np.diff(np.concatenate([[0], ends])))[:len(anchor)]
        inside = np.arange(len(anchor)) + length <= ends[piece]
        new = _changes(anchor) | _changes(piece)
        first = np.flatnonzero(new & inside)
        # Strings that would leave their text follow the last whole ones of a run.
        count = np.add.reduceat(inside, np.flatnonzero(new)).astype(np.int64)
        count = count[count > 0]
        owner = piece[first]
        yield (np.array([k for k, _, _ in batch])[owner], first - begins[owner] + np.array([o for _, o, _ in batch])[owner],
               count, hashes[anchor[first]], first, raw)


def _bytes_of(column: pa.ChunkedArray) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace") for t in column.to_pylist()]


def _groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the positions that have it."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(keys[part[0]]), part


def _steps(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of runs with these counts, its run and its place in it."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; true at the start."""
    return np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(v for v in column.to_pylist() if v), kind)


def _gathered(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``raw`` one after another."""
    return raw[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


def repeated_samples(docs: DataFrame, parts: int, length: int) -> DataFrame:
    """Samples seen in more than one document, for each block that has them: ``block, samples``."""
    def sample(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            blocks = t.column("block").to_numpy()
            codes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for text, _, _, code, _, _ in sampled_runs(_bytes_of(t.column("text")), length):
                codes.append(code)
                owners.append(text)
            code, owner = np.concatenate(codes), np.concatenate(owners)
            order = np.lexsort((owner, blocks[owner], code))
            code, owner = code[order], owner[order]
            fresh = _changes(code) | _changes(owner)
            code, block = code[fresh], blocks[owner[fresh]]
            # Two documents of a block are enough to show that a sample repeats.
            place = np.arange(len(code))
            since = np.maximum.accumulate(np.where(_changes(code) | _changes(block), place, 0))
            code, block = code[place - since < 2], block[place - since < 2]
            for bucket, at in _groups((code % np.uint64(parts)).astype(np.int64)):
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([bucket], pa.int32()), "samples": [_narrow(code[at])],
                    "blocks": [block[at].astype(np.int32).tobytes()]})

    def repeated(key: tuple, t: pa.Table) -> pa.Table:
        codes = _wide(_joined(t["samples"], np.uint8))
        blocks = _joined(t["blocks"], np.int32)
        _, group, count = np.unique(codes, return_inverse=True, return_counts=True)
        often = count[group] > 1
        codes, blocks = codes[often], blocks[often]
        found = [(block, np.unique(codes[at]).tobytes()) for block, at in _groups(blocks)]
        return pa.table({"block": pa.array([b for b, _ in found], pa.int32()), "samples": pa.array([s for _, s in found], pa.binary())})

    sampled = docs.select("block", "text").mapInArrow(sample, "bucket int, samples binary, blocks binary")
    return sampled.groupBy("bucket").applyInArrow(repeated, "block int, samples binary")


def _narrow(codes: np.ndarray) -> bytes:
    """The upper five bytes of each code; a sample taken for another by these is sorted needlessly, no more."""
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def _wide(five: np.ndarray) -> np.ndarray:
    """Five-byte codes as 64-bit numbers."""
    codes = np.zeros((len(five) // 5, 8), np.uint8)
    codes[:, :5] = five.reshape(-1, 5)
    return codes.reshape(-1).view("<u8")


def _in_order(t: pa.Table) -> pa.Table:
    """A block's documents in the order that numbers them."""
    return t.take(np.argsort(t["row_key"].to_numpy(), kind="stable"))


_RUNS = "bucket int, block int, ids binary, rows binary, starts binary, counts binary, strings binary"


def open_runs(docs: DataFrame, samples: DataFrame, parts: int, length: int) -> DataFrame:
    """Runs of strings whose sample repeats, with their bytes, by bucket; runs settled within a block have no bytes."""
    def select(key: tuple, t: pa.Table, repeated: pa.Table) -> pa.Table:
        out: dict[str, list] = {name.split()[0]: [] for name in _RUNS.split(", ")}
        known = np.unique(_joined(repeated["samples"], np.uint64))
        t = _in_order(t)
        ids = t["doc_id"].fill_null(_NO_ID).to_numpy()
        found = []
        for text, start, count, code, at, raw in sampled_runs(_bytes_of(t["text"]) if len(known) else [], length):
            often = np.isin(code >> np.uint64(24), known)
            text, start, count, code, at = (x[often] for x in (text, start, count, code, at))
            if len(text):
                found.append((text, start, count, code, _gathered(raw, at, count + length - 1)))
        if found:
            text, start, count, code, strings = (np.concatenate(x) for x in zip(*found))
            doc = ids[text]
            sizes = count + length - 1
            least = _least_of_equals(_equal_runs(strings, count, sizes)[1], doc)
            offsets = np.cumsum(sizes) - sizes

            def add(bucket: int, at: np.ndarray, with_bytes: bool) -> None:
                values = (bucket, key[0].as_py(), doc[at].tobytes(), text[at].astype(np.uint32).tobytes(), start[at].astype(np.int64).tobytes(),
                          count[at].astype(np.uint8).tobytes(), _gathered(strings, offsets[at], sizes[at]).tobytes() if with_bytes else None)
                for column, value in zip(out.values(), values):
                    column.append(value)

            settled = np.flatnonzero(doc > least)
            if len(settled):
                add(key[0].as_py(), settled, False)
            asked = np.flatnonzero(doc == least)
            for bucket, at in _groups((code[asked] % np.uint64(parts)).astype(np.int64)):
                add(bucket, asked[at], True)
        kinds = [pa.int32(), pa.int32()] + [pa.binary()] * 5
        return pa.table({name: pa.array(v, kind) for (name, v), kind in zip(out.items(), kinds)})

    # All columns pass, as in cut_repeats, so both read one shuffle of the texts.
    return docs.groupBy("block").cogroup(samples.groupBy("block")).applyInArrow(select, _RUNS)


def _ranked(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct keys."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(_changes(keys[order]))
    return ranks


def _words(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number that sorts like them; zeros follow the end."""
    return np.ndarray(len(raw), ">u8", np.append(raw, np.zeros(8, np.uint8)), strides=1)


def cover_ranks(raw: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of ``raw`` at the sample positions 3k and 3k + 1, compared to ``depth`` bytes.

    The result has a row for each k. ``depth`` is 8 plus a multiple of three, so that
    ranks of more bytes come from pairs of ranks of fewer: a sample position plus a
    multiple of three is one again.
    """
    padded = np.append(raw, np.zeros(-len(raw) % 3, np.uint8))
    ranks, done = _ranked(_words(padded).reshape(-1, 3)[:, :2].astype(np.uint64).reshape(-1)), 8
    while done < depth:
        step = min(done, depth - done) // 3 * 3
        later = np.append(ranks[step // 3 * 2:], np.zeros(step // 3 * 2, np.uint64))[:len(ranks)]
        ranks, done = _ranked(ranks << np.uint64(32) | later), done + step
    return ranks.reshape(-1, 2)


def _least_of_equals(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry the least value among those with the same key."""
    order = np.argsort(keys)
    lead = np.flatnonzero(_changes(keys[order]))
    least = np.empty_like(values)
    if len(lead):
        least[order] = np.repeat(np.minimum.reduceat(values[order], lead), np.diff(np.append(lead, len(order))))
    return least


def least_documents(raw: np.ndarray, starts: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes at ``starts``, the smallest document that has an equal one.

    The strings are sorted by their first and last eight bytes. Most differ there;
    the ranks of sample positions settle the others. These positions are a
    difference cover modulo three: for any two strings, some offset below three is
    a sample position in both. There the ranks decide all but the two to four bytes
    before and behind, which are compared themselves.
    """
    least = doc.copy()
    words = _words(raw)
    ends = mixed(words[starts].astype(np.uint64)) + words[starts + length - 8]
    order = np.argsort(ends)
    lead = _changes(ends[order])
    tied = np.sort(order[~(lead & np.append(lead[1:], True)[:len(lead)])])
    # Only the bytes of tied strings are ranked.
    at = starts[tied]
    needed = np.cumsum(np.bincount(at, minlength=len(raw) + 1) - np.bincount(at + length, minlength=len(raw) + 1))[:-1] > 0
    raw, at = raw[needed], (np.cumsum(needed) - 1)[at]
    depth = 8 + (length - 10) // 3 * 3
    ranks = cover_ranks(raw, depth)
    for offset in range(3):
        row, place = np.divmod(at + offset, 3)
        sampled = np.flatnonzero(place < 2)
        keys = ranks[row[sampled], place[sampled]]
        for k in (*range(offset), *range(offset + depth, length)):
            keys = keys << np.uint64(8) | raw[at[sampled] + k]
        least[tied[sampled]] = np.minimum(least[tied[sampled]], _least_of_equals(keys, doc[tied[sampled]]))
    return least


def _equal_runs(raw: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One run of each content, and for every run which of these it equals."""
    padded = np.zeros((len(sizes), 1 + int(sizes.max())), np.uint8)
    padded[:, 0] = counts
    padded[:, 1:][np.arange(padded.shape[1] - 1) < sizes[:, None]] = raw
    _, first, same = np.unique(padded.view(f"S{padded.shape[1]}").reshape(-1), return_index=True, return_inverse=True)
    return first, same


def repeated_strings(runs: DataFrame, length: int) -> DataFrame:
    """Sort one bucket at a time and give the strings with a smaller document: ``block, rows, starts, counts``."""
    def settle(key: tuple, t: pa.Table) -> pa.Table:
        has_bytes = np.array([s is not None for s in t["strings"].to_pylist()])
        done = t.filter(pa.array(~has_bytes)).select(["block", "rows", "starts", "counts"])
        t = t.filter(pa.array(has_bytes))
        if not len(t):
            return done
        counts = _joined(t["counts"], np.uint8).astype(np.int64)
        sizes = counts + length - 1
        raw, ids = _joined(t["strings"], np.uint8), _joined(t["ids"], np.int64)
        run, step = _steps(counts)
        # Whole runs that are equal are sorted once, for the smallest document that has them.
        kept, same = _equal_runs(raw, counts, sizes)
        owner, place = _steps(counts[kept])
        least = least_documents(raw, (np.cumsum(sizes) - sizes)[kept][owner] + place, _least_of_equals(same, ids)[kept][owner], length)
        hit = np.flatnonzero(ids[run] > least[(np.cumsum(counts[kept]) - counts[kept])[same[run]] + step])
        first = np.flatnonzero(_changes(hit - np.arange(len(hit))) | _changes(run[hit]))
        found = hit[first]
        lengths = np.diff(np.append(first, len(hit)))
        rows, starts = _joined(t["rows"], np.uint32), _joined(t["starts"], np.int64)
        per_blob = np.array([len(c) for c in t["counts"].to_pylist()])
        blocks = np.repeat(t["block"].to_numpy(), per_blob)
        out = [(block, rows[run[found[at]]].tobytes(), (starts[run[found[at]]] + step[found[at]]).tobytes(),
                lengths[at].astype(np.uint8).tobytes()) for block, at in _groups(blocks[run[found]])]
        columns = list(zip(*out)) or [()] * 4
        new = pa.table({name: pa.array(v, kind) for name, v, kind in zip(
            done.column_names, columns, [pa.int32()] + [pa.binary()] * 3)})
        return pa.concat_tables([done, new])

    return runs.groupBy("bucket").applyInArrow(settle, "block int, rows binary, starts binary, counts binary")


def _whole_characters(gone: np.ndarray, text: bytes) -> np.ndarray:
    """``gone`` without the bytes of UTF-8 characters of which a part stays."""
    starts = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    return np.logical_and.reduceat(gone, np.flatnonzero(starts))[np.cumsum(starts) - 1]


def cut_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes, n_removed, n_spans``.

    Removed is every byte covered by a string of ``length`` bytes (21 to 250) that also
    starts in a document with a smaller ``doc_id``; all strings are judged on the
    texts as they came, as UTF-8 bytes, NULL as the empty text. ``n_spans`` counts
    maximal removed runs. Matches stay inside a document; repeats within one, or
    between rows of one id, don't count. A row without an id comes after all
    others. With ``whole_characters`` a character stays unless all its bytes go, so
    ``kept`` is valid text. Strings are compared by their bytes; hashes only choose buckets.
    Columns of ``docs`` with the new names are replaced.
    """
    docs, names = set_apart(docs, "doc_id", "text")
    own = docs.columns
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / BLOCK_BYTES))
    row_key = F.xxhash64("doc_id", "text")
    blocks = docs.select(*own, row_key.alias("row_key"), F.pmod(row_key, F.lit(parts)).cast("int").alias("block"))
    samples = repeated_samples(blocks, parts, length)
    found = repeated_strings(open_runs(blocks, samples, parts, length), length)

    def cut(key: tuple, t: pa.Table, repeats: pa.Table) -> pa.Table:
        t = _in_order(t)
        texts = _bytes_of(t["text"])
        rows, starts = _joined(repeats["rows"], np.uint32).astype(np.int64), _joined(repeats["starts"], np.int64)
        ends = starts + _joined(repeats["counts"], np.uint8) + length - 1
        kept, removed, spans = list(texts), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for k, at in _groups(rows):
            size = len(texts[k]) + 1
            depth = np.cumsum(np.bincount(starts[at], minlength=size) - np.bincount(ends[at], minlength=size))
            gone = depth[:-1] > 0
            if whole_characters:
                gone = _whole_characters(gone, texts[k])
            kept[k] = np.frombuffer(texts[k], np.uint8)[~gone].tobytes()
            removed[k], spans[k] = gone.sum(), gone[0] + (np.diff(gone.astype(np.int8)) == 1).sum()
        t = t.select(own).append_column("kept", pa.array(kept, pa.binary()))
        for name, values in (("n_bytes", [len(x) for x in texts]), ("n_removed", removed), ("n_spans", spans)):
            t = t.append_column(name, pa.array(values, pa.int64()))
        return t

    schema = StructType([docs.schema[c] for c in own] + [StructField("kept", BinaryType())] + [
        StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")])
    done = blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut, schema)
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    return done.select(*named_back(names, *new), *new)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the 50-byte strings of earlier ones."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
