"""Token counts with a digest cache: a text is encoded once per tokenizer version.

Stored counts live in a folder of Parquet files keyed by the digest of the text
and of the tokenizer file. A run looks its texts up by digest, encodes one copy
of each text that is missing, appends the new counts and reads all from there.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm.text import named_back, set_apart
from crashframe.sources.tables import load_table
from crashframe.sources.workspace import new_work_dir

CACHE_SCHEMA = "text_digest binary, tokenizer string, n_tokens bigint"
MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
#: Characters of text that one call of the tokenizer gets, besides the last text.
BATCH_CHARS = 1_000_000


def read_model(path: str) -> tuple[bytes, str]:
    """A sentencepiece model file's bytes and their digest, which names the tokenizer version."""
    with open(path, "rb") as f:
        model = f.read()
    return model, hashlib.sha256(model).hexdigest()


def _batches(texts: list[str]) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def encode_counts(texts: DataFrame, model: bytes, version: str) -> DataFrame:
    """Rows of the cache for ``texts(text_digest, text)``, each encoded whole, without added tokens."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=model)
        for frame in frames:
            counts = [len(ids) for batch in _batches(frame["text"].tolist()) for ids in encoder.encode(batch, num_threads=1)]
            yield pd.DataFrame({"text_digest": frame["text_digest"], "tokenizer": version, "n_tokens": counts})

    return texts.select("text_digest", "text").mapInPandas(run, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, model_path: str, cache_path: str) -> DataFrame:
    """``docs`` with ``n_bytes, n_tokens, over_limit``; counts come from the cache at ``cache_path``.

    The key is the SHA-256 digest of the text's UTF-8 bytes, NULL counted as the
    empty text, which has no tokens. Copies of a text, however many, are encoded
    once: digests are reduced to one document each before any text moves. New
    counts are appended, so a later run over the same texts encodes nothing. Two
    runs that append the same digest at once leave two equal rows, which reading
    merges. Columns of ``docs`` with the new names are replaced.
    """
    spark = docs.sparkSession
    model, version = read_model(model_path)
    docs, names = set_apart(docs, "doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(text.cast("binary"), 256))
    keyed = docs.select("doc_id", text.alias("text"), digest.alias("text_digest"))
    # A first append of no rows makes the folder and fixes its columns.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def stored() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return cache.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))

    first = keyed.groupBy("text_digest").agg(F.min("doc_id").alias("doc_id"))
    missing = first.join(stored(), "text_digest", "left_anti")
    same = keyed["text_digest"].eqNullSafe(missing["text_digest"]) & keyed["doc_id"].eqNullSafe(missing["doc_id"])
    texts = keyed.join(missing, same, "left_semi")
    encode_counts(texts, model, version).write.mode("append").parquet(cache_path)

    sized = docs.select("*", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("text_digest"))
    return sized.join(stored(), "text_digest").select(
        *named_back(names, "n_bytes", "n_tokens", "over_limit"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          cache_path: str | None = None) -> DataFrame:
    """Token counts of every document of ``documents``.

    The tokenizer's folder defaults to ``TOKENIZER_DIR``. Without a ``cache_path``
    the run starts a cache of its own; pass one to share counts between runs.
    """
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, model_path, cache_path or new_work_dir(spark, "token_counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
