"""Jobs over the text tables of a data folder, one function of (spark, data_dir) each.

Each reads its whole table, runs its operator and returns one row per document,
vector, turn or piece.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.llm import chat, decontamination, mixing, packing, passages, private_data, quality, sharding, shingles, toxicity, vectors
from accountpulse.session import ensure_checkpoint_dir

TOKENIZER = "byte_bpe_50k.json"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of ``conversations`` with its legal role and its rendered piece."""
    return chat.repair_roles(_read(spark, data_dir, "conversations"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def toxicity_of(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(doc_id, held_out, score, predicted) and the columns ``keep``.

    Documents whose key hashes to 0 modulo 5 teach nothing.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    taught = labels.where(~held_out).select(F.col("doc_id").alias("key"), F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs.select(F.col("doc_id").alias("key"), "text"), taught)
    keep = keep or ["doc_id"]
    scored = toxicity.score_toxicity(docs.select(*{"doc_id", *keep} - {"text"}, "text"), model, with_text="text" in keep)
    return scored.select(
        *keep, held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_of(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts, shares and verdict of every document."""
    return quality.repetition_coverage(_read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shuffled shards of equal row counts, as read from the written shards."""
    sharded = sharding.shuffle_shards(_read(spark, data_dir, "documents"), 40)
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/shards-{uuid.uuid4().hex}"
    sharding.write_shards(sharded, path)
    text = F.col("text")
    return spark.read.schema(sharded.schema).parquet(path).select(
        "doc_id",
        (sharding.text_bytes(text) + 16).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, carry=["doc_id"])
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in token sequences of 1024."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_sequences(docs, tokenizer_path())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document by the overlap of its four-word shingles."""
    return shingles.jaccard_components(_read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that every document loses to strings of 200 bytes found elsewhere."""
    return passages.remove_repeats(_read(spark, data_dir, "documents"), with_text=False)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector of ``embeddings``."""
    return vectors.near_vectors(_read(spark, data_dir, "embeddings"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the text of every document."""
    return private_data.find_private_data(_read(spark, data_dir, "documents").select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of ``benchmark`` that every document repeats in passages of ten words or more."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, _read(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest",
    )
