"""The corpus operators applied to a folder of tables.

Every function takes a session and a folder that holds the tables as
``<folder>/<table>.parquet`` and returns one result over all their rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontaminate import find_benchmark_passages
from crashlens.llm.line_dedup import remove_repeated_passages
from crashlens.llm.pieces import encode_texts
from crashlens.llm.pseudonyms import with_pseudonyms
from crashlens.llm.quality import quality_verdicts
from crashlens.llm.credentials import KINDS, find_secrets
from crashlens.llm.search import search
from crashlens.llm.similar import near_duplicates
from crashlens.llm.shards import byte_balanced_shards
from crashlens.llm.toxicity import score_toxicity
from crashlens.llm.urls import judge_urls

#: Hosts and starts of paths that are decided without the model.
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Least probability at which a document counts as toxic.
TOXIC = 0.4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return quality_verdicts(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words and benchmark items of the passages it shares with the benchmark."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"), "passages.contaminated", "passages.spans",
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of lines that occur earlier in the corpus."""
    return remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 contiguous shards of nearly equal size in bytes."""
    placed = byte_balanced_shards(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, by fixed patterns and by how random a string looks."""
    found = find_secrets(_table(spark, folder, "documents"))
    kinds = F.array(*(F.lit(k) for k in KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kinds[x["kind"]], x["start"], x["end"])), ",")
    counts = [F.expr(f"cast(size(filter(spans, x -> x.kind = {k})) as long)").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    by_pattern = F.filter("spans", lambda x: x["kind"] < KINDS.index("random"))
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and how many documents are similar to it."""
    return near_duplicates(_table(spark, folder, "documents")).drop("row_hash")


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The two flags the labels table has, in the order of the chain: poor quality, then toxic."""
    return _table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of poor quality and toxic, and whether it counts as toxic."""
    scored = score_toxicity(_table(spark, folder, "documents"), toxicity_labels(spark, folder), ["poor", "toxic"], keep=["doc_id"])
    return scored.select("doc_id", F.col("toxicity")[0].alias("p_poor"), F.col("toxicity")[1].alias("p_toxic"), (F.col("toxicity")[1] >= TOXIC).alias("toxic"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block by their address."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Each document's SentencePiece ids, and whether decoding them gives the text back."""
    docs = _table(spark, folder, "documents")
    encoded = encode_texts(docs, model_file or default_model(), keep=["doc_id"], check_col="round_trip")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "round_trip")


def pseudonymised_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Documents with pseudonyms for personal numbers, dates and mail addresses.

    The key comes from the setting ``spark.crashlens.pseudonymKey`` unless
    given.  The default key is public: it links equal values but hides nothing
    from a reader who knows it.
    """
    key = key or spark.conf.get("spark.crashlens.pseudonymKey", "a public key for trials")
    made = with_pseudonyms(_table(spark, folder, "documents").select("doc_id", "text"), key.encode())
    return made.select("doc_id", "text", "replaced.*")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by the words they share."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
