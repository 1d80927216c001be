"""Which sources of a language use other words than the rest, and which words make the difference."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import saved
from tidemark.llm.words import slices

# What lies between terms: every ASCII character but letters (capitals are lower-cased before).
BETWEEN = r"[\x00-\x60\x7B-\x7F]+"
SHARD_CELLS = 1 << 21  # terms times sources that one task compares


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, by language and source, within parts of a batch.

    The empty term stands for the source itself, so that sources without terms stay known.
    """
    for part in (p for b in batches for p in slices(b, most_bytes=1 << 22)):
        words = pc.split_pattern_regex(pc.ascii_lower(part["text"]), pattern=BETWEEN)
        terms = pc.dictionary_encode(pc.list_flatten(words))
        lang, source = pc.dictionary_encode(part["lang"]), pc.dictionary_encode(part["source"])
        each = pa.table({"doc": pc.list_parent_indices(words), "term": terms.indices})
        each = each.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
        by_source = pa.table({
            "lang": lang.indices.take(each["doc"]), "source": source.indices.take(each["doc"]),
            "term": each["term"], "n": each["count_all"]})
        found = by_source.group_by(["lang", "source", "term"], use_threads=False).aggregate(
            [("n", "sum"), ("n", "count")])
        yield from pa.table({
            "lang": lang.dictionary.take(found["lang"]), "source": source.dictionary.take(found["source"]),
            "term": terms.dictionary.take(found["term"]), "n": found["n_sum"],
            "docs": found["n_count"]}).filter(pc.field("term") != "").to_batches()
        known = pa.table({"lang": part["lang"], "source": part["source"]}).group_by(
            ["lang", "source"], use_threads=False).aggregate([])
        none = pa.array(np.zeros(known.num_rows, np.int64))
        yield from pa.table({
            "lang": known["lang"], "source": known["source"],
            "term": pa.array([""] * known.num_rows, pa.string()), "n": none, "docs": none}).to_batches()


def shares(counts: np.ndarray, total: np.ndarray, kinds: int) -> np.ndarray:
    """Smoothed shares of the terms in parts of a billion: 1 + floor(10^9 (count + 2) / (total + 2 kinds)).

    The division goes on three digits at a time, which keeps it exact for all counts up to 10^15.
    """
    rest, whole = counts + 2, total + 2 * kinds
    out = np.zeros_like(rest)
    for _ in range(3):
        out = out * 1000 + rest * 1000 // whole
        rest = rest * 1000 % whole
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How much two shares differ, measured against their size, rounded down."""
    return (p - q) ** 2 // (p + q)


def _compare(top: int):
    """A function that compares all sources of a language over the terms of one shard."""
    def compare(groups: pa.Table, words: pa.Table) -> pa.Table:
        groups = groups.sort_by("source")
        sources, kinds = groups["source"].to_pylist(), groups["kinds"][0].as_py()
        totals = groups["total"].to_numpy()
        terms = pc.unique(words["term"]).sort()
        counts = np.zeros((len(terms), len(sources)), np.int64)
        counts[pc.index_in(words["term"], terms).to_numpy(),
               pc.index_in(words["source"], groups["source"]).to_numpy()] = words["n"].to_numpy()
        if len(terms):
            own = shares(counts, totals, kinds)
            everyone = shares(counts.sum(axis=1), totals.sum(), kinds)
        else:
            own, everyone = counts, counts.sum(axis=1)
        rows: list[tuple[str, str, str, int]] = []
        for i, source in enumerate(sources):
            sums = distance(own[:, i:i + 1], own).sum(axis=0).tolist()
            rows += [(source, "pair", other, sums[j]) for j, other in enumerate(sources) if j != i]
            more = np.flatnonzero((counts[:, i] > 0) & (own[:, i] > everyone))
            value = distance(own[more, i], everyone[more])
            # Terms are in order, so a stable sort leaves ties in the order of their names.
            for at in np.argsort(-value, kind="stable")[:top]:
                rows.append((source, "term", terms[more[at]].as_py(), int(value[at])))
        source, part, item, value = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"lang": pa.array([groups["lang"][0].as_py()] * len(rows), pa.string()),
                         "source": pa.array(source, pa.string()), "part": pa.array(part, pa.string()),
                         "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})
    return compare


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language differ in their words: lang, source, part, item, value, rank.

    Terms are runs of letters and characters outside ASCII, A-Z in lower case. A language keeps the
    terms that at least ``least_docs`` of its documents hold. Part ``pair`` has a row for every
    other source of the language, with the distance between the two over all kept terms. Part
    ``term`` has the ``top`` kept terms that the source uses more than the language as a whole.
    Ranks run by falling value within source and part; ties go by the item's bytes.

    NULL texts, languages and sources count as empty ones. A source without terms is compared like
    the others, with no occurrences. Repeated rows are documents of their own. An empty table gives
    no rows, and other columns are ignored.

    Texts are counted where they lie; only terms and their counts are shuffled. Each task then
    compares all sources of a language over some of the terms, and the sums are added up.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                          for c in ("lang", "source", "text")])
    counts = saved(texts.mapInArrow(
        _count_terms, "lang string, source string, term string, n bigint, docs bigint")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(
        (F.col("docs") >= least_docs) | (F.col("term") == "")).select("lang", "term")
    words = saved(counts.join(kept, ["lang", "term"], "left_semi").select("lang", "source", "term", "n"))
    groups = words.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(
        words.groupBy("lang").agg((F.count_distinct("term") - 1).alias("kinds")), "lang")

    cells = groups.groupBy("lang").agg((F.count("*") * F.max("kinds")).alias("cells"))
    shards = max(1, math.ceil((cells.agg(F.max("cells")).first()[0] or 0) / SHARD_CELLS))
    spread = groups.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    # New names for the columns, as both sides come from the same words.
    dealt = words.where("term != ''").toDF("of", "source", "term", "n").withColumn(
        "shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int"))
    found = spread.groupBy("lang", "shard").cogroup(dealt.groupBy("of", "shard")).applyInArrow(
        _compare(top), "lang string, source string, part string, item string, value bigint")
    values = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order)).where(
        (F.col("part") == "pair") | (F.col("rank") <= top))
