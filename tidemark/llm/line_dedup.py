"""Repeated lines: keep each line only in the first document that holds it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import WHITE_SPACE, hash128, lower_ascii, whole_text
from tidemark.llm.shared import saved


def _first_holders(rows: DataFrame, *key: str) -> DataFrame:
    """Adds ``first_doc``, the first document of each key, by one pass over sorted rows.

    Rows are range-partitioned by the key and sorted by document and position within it, so
    the running window reads them as a stream and holds one row at a time.
    """
    ranged = rows.repartitionByRange(*key).sortWithinPartitions(*key, "doc_id", "pos")
    running = (Window.partitionBy(*key).orderBy("doc_id", "pos")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranged.withColumn("first_doc", F.first("doc_id").over(running))


def dropped_line_bitmaps(docs: DataFrame, min_length: int = 10, spread: int = 64) -> DataFrame:
    """Per document the lines to drop, as a compressed bitmap: doc_id, words, n_dropped.

    A line's key is the line without white space at its ends, in lower case (A-Z only). Keys
    of at least ``min_length`` code points stay in the smallest ``doc_id`` that holds them,
    with all their lines there, and go everywhere else. ``words`` holds 64 lines per number,
    bit i of word k for line 64 k + i, up to the last word with a dropped line. Documents
    that keep every line have no row.

    First holders are found in two rounds. The first deals every key to ``spread`` parts by
    document; lines that lose there are settled, and at most ``spread`` documents per key go
    into the second round, however many documents share a line.

    NULL texts have one empty line. Rows with a NULL ``doc_id`` take no part.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode(F.split(whole_text(), "\n")).alias("pos", "line"))
    lines = lines.where(F.length("line") >= min_length).withColumn(
        "norm", F.btrim("line", F.lit(WHITE_SPACE)))
    keys = lines.where(F.length("norm") >= min_length).select(
        hash128(lower_ascii(F.col("norm"))).alias("key"), "doc_id", "pos")
    keys = saved(keys.select("key.hi", "key.lo", "doc_id", "pos",
                             F.pmod(F.xxhash64("doc_id"), F.lit(spread)).alias("part")))
    lost = F.col("doc_id") > F.col("first_doc")
    parts = saved(_first_holders(keys, "hi", "lo", "part"))
    finals = _first_holders(parts.where(~lost).drop("first_doc"), "hi", "lo")
    dropped = parts.where(lost).select("doc_id", "pos").union(
        finals.where(lost).select("doc_id", "pos"))
    bits = dropped.groupBy("doc_id", F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                 F.col("pos") % 64)).alias("bits"))
    sparse = bits.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("m"),
        F.max("word").alias("last"), F.sum(F.bit_count("bits")).alias("n_dropped"))
    dense = F.transform(F.sequence(F.lit(0), F.col("last")),
                        lambda k: F.coalesce(F.element_at("m", k), F.lit(0).cast("bigint")))
    return sparse.select("doc_id", dense.alias("words"), "n_dropped")


def _without_dropped(text: Column, bitmap: Column) -> Column:
    def stays(_: Column, i: Column) -> Column:
        word = F.coalesce(F.get(bitmap, F.floor(i / 64).cast("int")), F.lit(0).cast("bigint"))
        return F.getbit(word, i % 64) == 0

    return F.when(bitmap.isNull(), text).otherwise(
        F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """The documents with repeated lines taken out of ``text``; all columns are kept.

    Adds n_lines (before dropping) and n_dropped, replacing columns of those names. A text
    whose lines all go becomes empty; a NULL text becomes empty.
    """
    base = docs.drop("n_lines", "n_dropped")
    bitmap = "bitmap" + "_" * max(map(len, docs.columns))  # longer than any name it could clash with
    bitmaps = (dropped_line_bitmaps(docs, min_length).withColumnRenamed("words", bitmap)
               .hint("shuffle_hash"))
    text = whole_text()
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return (base.join(bitmaps, "doc_id", "left")
            .withColumns({"n_lines": n_lines.cast("bigint"),
                          "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("bigint"),
                          "text": _without_dropped(text, F.col(bitmap))})
            .select(*base.columns, "n_lines", "n_dropped"))
