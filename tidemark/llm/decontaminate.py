"""Benchmark decontamination: test items that stand inside training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import whole_text, word_shingles
from tidemark.llm.shared import saved, small_or_shuffled


def item_sketches(items: DataFrame, containment: float = 0.8, words: int = 5) -> DataFrame:
    """Per test item its shingle set and a MinHash sketch sized by its size partition.

    Items are partitioned by the power of two below their shingle count. All items of a
    partition take the sketch length of its largest size u: the u - ceil(c u) + 1 smallest
    hashes. A document that holds a share c of an item's shingles lacks fewer of them than the
    sketch has, so it always shares at least one hash of the sketch.

    Items without words have no row. Returns item_id, shingles, n_shingles, size_class, sketch.
    """
    sets = (items.where(F.col("item_id").isNotNull())
            .select("item_id", F.array_sort(F.array_distinct(
                word_shingles(whole_text(), words))).alias("shingles"))
            .withColumn("n_shingles", F.size("shingles")).where("n_shingles > 0"))
    size_class = F.floor(F.log2(F.col("n_shingles"))).cast("int")
    largest = F.pow(F.lit(2), F.col("size_class") + 1) - 1
    length = (largest - F.ceil(largest * containment - 1e-9) + 1).cast("int")
    return (sets.withColumn("size_class", size_class)
            .withColumn("sketch", F.slice("shingles", F.lit(1), length)))


def contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8,
                 words: int = 5) -> DataFrame:
    """Pairs of a document and a test item of which it holds a share of at least
    ``containment``, counted in distinct shingles of ``words`` words.

    An item of fewer words is sought whole, among document runs of its own word count.
    The sketches find candidates in whole documents of any length; their exact shingle sets
    decide. Only the matching hashes are shuffled. Items or documents without words match
    nothing; repeated items each match; rows with a NULL id take no part.

    Returns doc_id, item_id, n_shared, n_shingles, containment.
    """
    size = F.size(word_shingles(whole_text(), 1))
    short = [n for n, in items.select(size.alias("n")).where(F.col("n").between(1, words - 1))
             .distinct().collect()]
    found = _contaminated(docs, items.where(size >= words), containment, words)
    for n in sorted(short):
        found = found.unionAll(_contaminated(docs, items.where(size == n), containment, n))
    return found


def _contaminated(docs: DataFrame, items: DataFrame, containment: float, words: int) -> DataFrame:
    """``contaminated`` for items of at least ``words`` words."""
    sketches = saved(item_sketches(items, containment, words))
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", whole_text().alias("text"))
    hashes = lambda t: t.select("doc_id", F.explode(word_shingles(F.col("text"), words)).alias("h"))
    probes = saved(sketches.select("item_id", F.explode("sketch").alias("h")))
    candidates = saved(hashes(texts).join(small_or_shuffled(probes), "h")
                       .select("doc_id", "item_id").distinct())
    ids = saved(candidates.select("doc_id").distinct())
    suspects = texts.join(small_or_shuffled(ids), "doc_id", "left_semi")
    members = saved(sketches.select("item_id", F.explode("shingles").alias("h")))
    shared = (hashes(suspects).join(small_or_shuffled(members), "h")
              .groupBy("doc_id", "item_id").agg(F.countDistinct("h").alias("n_shared")))
    sizes = sketches.groupBy("item_id").agg(F.max("n_shingles").alias("n_shingles"))
    return (shared.join(candidates, ["doc_id", "item_id"], "left_semi").join(sizes, "item_id")
            .where(F.col("n_shared") >= containment * F.col("n_shingles") - 1e-9)
            .select("doc_id", "item_id", "n_shared", "n_shingles",
                    (F.col("n_shared") / F.col("n_shingles")).alias("containment")))


def remove_contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The documents that hold no test item; all columns are kept."""
    hits = contaminated(docs, items, containment).select("doc_id").distinct()
    return docs.join(hits, "doc_id", "left_anti").select(*docs.columns)
