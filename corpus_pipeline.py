"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage
before has kept and ``folder`` holds the tables ``labels`` and ``benchmark``.
All stages but the last return the columns of ``docs``.  Null and empty texts
are neither toxic nor contaminated and have no passages to lose; as near
duplicates they count as one text, so one of them stays.  So does one of any
repeated rows.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontaminate import find_benchmark_passages
from crashlens.llm.jobs import TOXIC, default_model, toxicity_labels
from crashlens.llm.line_dedup import remove_repeated_passages
from crashlens.llm.pieces import encode_texts
from crashlens.llm.similar import keep_first_of_each_class
from crashlens.llm.toxicity import score_toxicity
from crashlens.session import work_path


def _new_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    return "found_" + "_".join(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic."""
    name = _new_name(docs)
    scored = score_toxicity(docs, toxicity_labels(spark, folder), ["poor", "toxic"], out_col=name)
    return scored.where(F.col(f"`{name}`")[1] < TOXIC).select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    name = _new_name(docs)
    cut = remove_repeated_passages(docs, out_col=name)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col(f"`{name}`") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_first_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    name = _new_name(docs)
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), out_col=name)
    return found.where(~F.col(f"`{name}`.contaminated")).select(*(F.col(f"`{c}`") for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's SentencePiece ids."""
    encoded = encode_texts(docs.select("doc_id", "text"), default_model(), keep=["doc_id"])
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
