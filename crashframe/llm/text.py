"""Column expressions and small helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: blanks, tabs and line breaks, nothing else.
WORD_GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for NULL, without building them."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, _UPPER, _UPPER.lower())


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it inside a lambda.

    Unlike a helper column, this stays one evaluation when the optimizer moves
    the expression into a filter.
    """
    return F.transform(F.array(value), use)[0]


def set_apart(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with every column but ``used`` renamed, so that none can clash with a helper column, and the new name of each."""
    names = {c: c if c in used else f"own_{k}" for k, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def named_back(names: dict[str, str], *replaced: str) -> list[Column]:
    """The columns of :func:`set_apart` under their old names, without those that are ``replaced``."""
    return [F.col(now).alias(c) for c, now in names.items() if c not in replaced]


def window_hashes(words: Column, length: int) -> Column:
    """An array with one hash for every window of ``length`` consecutive entries of ``words``.

    Equal windows have equal hashes. Hashes of 1, 2, 4, ... words are built from
    each other, so a word is hashed once however long the window is. An array
    shorter than a window gives an empty one.
    """
    def widened(hashes: Column, width: int) -> Column:
        if 2 * width <= length:
            return once(_joined(hashes, hashes, width), lambda wider: widened(wider, 2 * width))
        starts = F.greatest(F.size(hashes) - (length - 1), F.lit(0))
        return _joined(F.slice(hashes, 1, starts), hashes, length - width)

    return once(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: widened(hashes, 1))


def _joined(first: Column, second: Column, offset: int) -> Column:
    return F.transform(first, lambda h, i: F.xxhash64(h, F.get(second, i + offset)))


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: the CRC-32 of its id as text modulo ``folds`` (-1 for a NULL id)."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)), F.lit(-1)).cast("int")


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df``, chosen by the hash of ``key``; all rows when there are fewer.

    The same rows come back on every run. The expected size is the bound; the
    actual size strays from it by a few times its square root.
    """
    total = df.count()
    if total <= max_rows:
        return df
    share = int(max_rows / total * 2**31)
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(2**31)) < share)
