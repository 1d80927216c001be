"""One job per text operator over a folder of tables (``<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import (decontaminate, exact_dedup, jaccard_join, line_dedup, nearest, pieces, quality, repeats,
                          resampling, source_audit, suffix_tree_lm)
from tidemark.llm.columns import whole_text
from pyspark.sql import functions as F


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def piece_model() -> str:
    """The default vocabulary: the SentencePiece BPE model in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_encode_pieces(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of the round trip of every document through the vocabulary."""
    docs = table(spark, tables, "documents")
    return pieces.encoding_digests(pieces.encode_documents(docs, model_path or piece_model()))


def run_find_contaminated(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share found."""
    return decontaminate.contaminated(table(spark, tables, "documents"),
                                      table(spark, tables, "benchmark"))


def run_exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equal documents; the newest row (largest id) of each stays."""
    return exact_dedup.exact_copies(table(spark, tables, "documents"), keep="largest")


def run_drop_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What repeated-line removal does to every document, as counts and a digest."""
    done = line_dedup.drop_repeated_lines(table(spark, tables, "documents"))
    return done.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(whole_text(), 256).alias("kept_sha256"))


def run_score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of every document; one in seven is held out from training."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 7
    return suffix_tree_lm.score_documents(table(spark, tables, "documents"), remainder == 2)


def trusted_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that reviewers marked as good and not toxic."""
    return table(spark, tables, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def run_judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The perplexity of every document and whether it is good enough to keep."""
    return quality.judge(table(spark, tables, "documents"), trusted_labels(spark, tables))


def run_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share most of their four-word runs."""
    return jaccard_join.similar_documents(table(spark, tables, "documents"), words=4, share=85)


def run_remove_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What the removal of repeated passages does to every document, as counts and a digest."""
    done = repeats.remove_repeats(table(spark, tables, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def run_largest_products(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth id."""
    found = nearest.largest_products(table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def run_resample(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark's texts."""
    done = resampling.resample(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return done.select("doc_id", "n_features", "weight", "score", "rank")


def run_audit_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How the sources of every language differ in their words."""
    return source_audit.audit_sources(table(spark, tables, "documents"))
