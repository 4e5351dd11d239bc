"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near-duplicates stays,
personal data is masked, sources are mixed to their target weights, and what is
left is packed into token sequences. Each stage takes (spark, docs, data_dir)
and reads only what the stage before it kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.llm import mixing, packing, private_data, queries, shingles
from accountpulse.session import cut_lineage, ensure_checkpoint_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    ensure_checkpoint_dir(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return queries.toxicity_of(docs, labels, keep=COLUMNS).where("predicted = 0").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles at a similarity of 0.8 or more.

    The row with the smallest doc_id stays, and so do all texts without words. Of rows
    that repeat both doc_id and text one stays; rows without doc_id all stay. Rows are told
    apart by a hash of doc_id and text, as a doc_id can occur with several texts.
    """
    ensure_checkpoint_dir(spark)
    rows = docs.withColumn("row", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    groups = shingles.jaccard_components(rows, n=5, similarity=0.8, key="row").where("row IS NOT NULL")
    members = cut_lineage(groups.join(rows.select("row", "doc_id").distinct(), "row"))
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    gone = members.select("row").distinct().join(first, "row", "left_anti")
    kept = rows.where("row IS NOT NULL").join(gone, "row", "left_anti").dropDuplicates(["doc_id", "text"])
    return kept.select(*COLUMNS).unionByName(docs.where("doc_id IS NULL").select(*COLUMNS))


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = private_data.find_private_data(docs, masked=True)
    return found.withColumn("text", F.col("masked")).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: never, once or twice."""
    ensure_checkpoint_dir(spark)
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their places in token sequences of 1024."""
    ensure_checkpoint_dir(spark)
    return packing.pack_sequences(docs.select("doc_id", "text"), queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("private data", mask_private_data),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the checkpoint folder and read again."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
