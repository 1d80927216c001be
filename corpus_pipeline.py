"""From raw documents to token ids: a cleaning pipeline for language-model training text.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, jaccard_join, line_dedup, pieces, quality
from tidemark.llm.jobs import piece_model, table, trusted_labels
from tidemark.session import fresh_location


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that read like trusted text."""
    rejected = quality.judge(docs, trusted_labels(spark, tables)).where("not kept")
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that an earlier document holds already."""
    return line_dedup.drop_repeated_lines(docs).select(docs.columns).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of every group of near copies."""
    groups = jaccard_join.similar_documents(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.remove_contaminated(docs, table(spark, tables, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every remaining document, with the text they decode to."""
    return pieces.encode_documents(docs, piece_model())


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_test_items),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        folder = fresh_location(spark, name)
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
