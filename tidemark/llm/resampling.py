"""Importance resampling: draws the documents that look most like a target collection.

Features are runs of consecutive words, hashed into buckets. A bucket is worth the log ratio of its
frequencies in the target and in the corpus, and a document the sum over its features. Random
noise on the sums (Gumbel noise) makes the highest scores a sample without replacement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import saved
from tidemark.llm.words import slices, text_bytes

# Words: digits, a-z (after lower-casing A-Z) and every character outside ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
STRETCH = 1 << 20  # bytes searched for words at a time


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of 1 to ``longest`` words of many texts: run length, text number and bucket of each.

    The texts are joined with line feeds, which no word contains, and one pattern finds the words
    of all. The borders of the texts tell which text a word is from, and runs that begin in one
    text and end in another are left out. Long input is searched in stretches that end between
    two words; the last words of a stretch are carried to the next one.
    """
    data, borders = text_bytes(texts)
    joined = np.insert(data, borders[1:], 10).tobytes().lower()
    borders = borders[1:] + np.arange(1, len(borders))  # where the next text begins
    words: list[bytes] = []
    owners = np.zeros(0, np.int64)
    start = 0
    while start < len(joined):
        gap = _GAP.search(joined, min(start + STRETCH, len(joined) - 1))
        end = gap.end() if gap else len(joined)
        carried = len(words)
        words += _WORD.findall(joined, start, end)
        inside = _IN_WORD[np.frombuffer(joined, np.uint8, end - start, start)]
        begins = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1]))) + start
        owners = np.append(owners, np.searchsorted(borders, begins, "right"))
        hashes: list[int] = []
        for length in range(1, min(longest, len(words)) + 1):
            # The hash of a longer run goes on from that of the run without its last word.
            hashes = list(map(crc32, words[length - 1:], (crc32(b" ", h) for h in hashes))) \
                if hashes else list(map(crc32, words))
            last = np.arange(length - 1, len(words))
            own = (owners[last] == owners[last - length + 1]) & (last >= carried)
            yield length, owners[last][own], (np.array(hashes, np.int64) % buckets)[own]
        keep = min(longest - 1, len(words))
        words, owners = words[len(words) - keep:], owners[len(owners) - keep:]
        start = end


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket; the result has ``buckets`` numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in (p for b in batches for p in slices(b)):
            for _, _, found in features(part["text"], longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a document: 1000 times the log ratio, rounded down.

    Every bucket counts once more than it was seen, so that none is empty.
    """
    s, t, n = corpus.astype(float), target.astype(float), len(corpus)
    ratio = (t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight (the sum of the features' gains) of every document."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            words, runs, weight = np.zeros((3, part.num_rows), np.int64)
            for length, owner, bucket in features(part["text"], longest, len(gain)):
                n = np.bincount(owner, minlength=part.num_rows)
                runs += n
                words += n if length == 1 else 0
                weight += np.bincount(owner, gain[bucket], part.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(words), pa.array(runs), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        add_up, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024,
             longest: int = 1, buckets: int = 10_000, least_words: int = 20) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``least_words`` words, by likeness to target.

    Returns every document with n_words, n_features, weight, score and rank. The drawn documents
    have the ranks 1, 2, 3 and so on from the highest score; ties go to the smaller id. The others'
    rank is NULL. The noise depends on ``seed`` and the id alone, so a second run draws the same.

    NULL texts count as empty, and a document without words has weight 0. Repeated rows are
    documents of their own with equal scores, and a NULL id counts as an empty one. Empty tables
    are allowed: without documents there are no rows, without a target all gains follow from the
    corpus. Other columns are ignored.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = weigh(docs, gain, longest).withColumn("score", F.col("weight") + noise)

    # A global sort gives rising numbers, whose upper bits are the partition and whose lower 33
    # bits the place in it. With the sizes of the partitions before, they make exact ranks.
    fits = F.col("n_words") >= least_words
    place = saved(scored.orderBy(fits.desc(), F.desc("score"), "doc_id")
                  .withColumn("place", F.monotonically_increasing_id())
                  .withColumn("part", F.shiftright("place", 33)))
    sizes = place.groupBy("part").agg(F.count("*").alias("rows"), F.count_if(fits).alias("fitting"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
                          F.sum("fitting").over(Window.partitionBy()).alias("all_fitting"))
    rank = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    quota = F.floor(F.col("all_fitting") * percent / 100)
    # One row a partition of the sort, so the broadcast is small at any size.
    return place.join(F.broadcast(starts), "part").select(
        "doc_id", "n_words", "n_features", "weight", "score",
        F.when(rank <= quota, rank).alias("rank"))
