"""The text operators applied to whole tables; each function takes (spark, data_dir).

``data_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
toxic) as parquet. Results carry ids and digests; the operators' own modules
return the texts, spans and files behind them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .archives import read_archives, write_archives
from .byte_pairs import BytePairs, decode_texts, encode_texts
from .contamination import find_benchmark_passages
from .near_duplicates import near_duplicate_groups
from .passages import remove_repeated_passages
from .secrets import RULES, findings, update_ledger
from .sharding import shard_rows
from .simhash import simhash_groups
from .toxicity import score, train

#: Rank file of the vocabulary, in the folder of tokenizers.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Shards that the documents are dealt into.
N_SHARDS = 40
#: Scores from here on count as toxic.
TOXIC = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur twice."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page as it reads back from the WARC archives it was written to."""
    path = scratch_path(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path, "2026-01-01T00:00:00Z")
    payload = F.col("payload")
    return read_archives(spark, path).select(
        F.col("record_id").cast("bigint").alias("page_id"),
        F.coalesce(F.octet_length(payload).cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), "digest").alias("payload_digest"), "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))


def is_contaminated() -> Column:
    """Whether benchmark phrases cover a twentieth of a text's words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The BPE tokens of each document, and the text they decode to."""
    vocabulary = BytePairs.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokens = decode_texts(encode_texts(table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("text", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document in a reproducible shuffle; shards have equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, "doc_id", "text_crc32", n_shards=N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal texts that each document belongs to, named by its smallest id."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model trained on the labels not held out."""
    docs = table(spark, data_dir, "documents")
    scored = score(docs, train(docs, table(spark, data_dir, "labels").where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has passwords, access keys or long hexadecimal strings."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = findings(docs, update_ledger(docs, scratch_path(spark, "secrets-ledger"))).drop("text")
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("bigint").alias(f"n_{r.kind}")
              for r in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest id among those with similar ones."""
    found = simhash_groups(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
