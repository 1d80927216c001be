"""Exact duplicates: texts that are equal after lower-casing A-Z."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import lower_ascii, whole_text


def exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document with the document that stands for its group of equal texts.

    Groups are formed by a 128-bit content hash and then by the bytes themselves, so texts
    whose hashes collide stay apart. Equal texts collapse before the shuffle: a text held by
    a third of all rows crosses it once per task. ``keep`` says whether the smallest or the
    largest ``doc_id`` of a group stays.

    NULL texts count as empty and form one group. Rows with a NULL ``doc_id`` are counted and
    never stay unless their group has no other row. Rows that repeat an id are all kept or all
    dropped. Columns other than ``doc_id`` and ``text`` are ignored.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    stays = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    texts = docs.select("doc_id", lower_ascii(whole_text()).alias("norm"))
    texts = texts.withColumn("content_hash", F.unhex(F.md5("norm")))
    groups = (texts.groupBy("content_hash", "norm")
              .agg(stays.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("content_hash", F.sha2("norm", 256).alias("text_sha256"),
                      "keep_id", "group_size"))
    # The digest tells apart groups that share a content hash.
    members = texts.select("doc_id", "content_hash", F.sha2("norm", 256).alias("text_sha256"))
    return members.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
