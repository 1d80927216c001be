"""Removes passages that occur more than once anywhere in the corpus, byte by byte.

Every 200-byte window has an anchor, the 64-byte run with the smallest hash in it, so equal
windows have equal anchors. Consecutive windows with one anchor form a stretch. Stretches with
equal bytes are repeats as a whole. Different stretches with equal anchors are compared in
bounded blocks: the block's suffixes are sorted by their first 200 bytes, so that equal windows
become neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import whole_text
from tidemark.llm.shared import saved
from tidemark.llm.words import BACK, STEP, mix, power, slices, text_bytes

LENGTH = 200
RUN = 64
BLOCK_BYTES = 4 << 20
CROWD = 2000  # anchors with more different stretches are compared by window hashes instead
BREAK = 0xFF  # never part of UTF-8 text
_BYTE = np.random.default_rng(64).integers(0, 2**64, 256, dtype=np.uint64)
_STRETCH = "doc bigint, start bigint, span bigint, anchor bigint, content bigint"


def _run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, by doubling."""
    n = max(len(data) - length + 1, 0)
    h, have, out, done = _BYTE[data], 1, np.zeros(n, np.uint64), 0
    while True:
        if length & have:
            out = out * np.uint64(31) + h[done:done + n]
            done += have
        if done == length:
            return mix(out)
        h = h[:-have] * np.uint64(STEP) + h[have:]
        h ^= h >> np.uint64(29)
        have *= 2


def stretches(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches of texts that lie one after another in ``data``: text, first window in the
    text, bytes covered, anchor hash, content hash."""
    sizes = np.diff(borders)
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(np.arange(len(data)) + LENGTH <= borders[1:][text])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 5
    runs = _run_hashes(data, RUN)
    # Hash above, position below: the smallest is the leftmost of the smallest hashes.
    least = (runs & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(runs), dtype=np.uint64)
    width, reach = LENGTH - RUN + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    at = (np.minimum(least[inside], least[inside + width - reach])
          & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
    span = last - first + LENGTH
    # The same run hashes in the same order mean the same bytes.
    total = np.zeros(len(runs) + 1, np.uint64)
    np.cumsum(runs * power(STEP, len(runs)), out=total[1:])
    content = mix((total[last + width] - total[first]) * power(BACK, len(runs))[first]
                  + mix((at[new] - first + (span << 32)).astype(np.uint64)))
    return (text[first], first - borders[text[first]], span, runs[at[new]].view(np.int64),
            content.view(np.int64))


def repeated_starts(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the ``length`` bytes from each position on occur at another position too.

    The text ends with BREAK; strings that hold a BREAK are not judged and count as single.

    Suffixes are sorted by their first 8 bytes, then by twice as many from the order so far, up
    to ``length``. A suffix leaves once no other shares the bytes compared, or a BREAK is
    reached; its place in the order stays, as longer strings are ranked by the places of their
    two ends.
    """
    n = len(text)
    ends = np.flatnonzero(text == BREAK)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)
    width = min(8, length)
    open_ = np.flatnonzero(left >= width)
    key = np.zeros(len(open_), np.uint64)
    for j in range(width):
        key = (key << np.uint64(8)) | text[open_ + j]
    place = np.zeros(n, np.uint64)
    while True:
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        new = np.diff(key, prepend=~key[:1]) != 0
        first = np.flatnonzero(new)
        size = np.diff(first, append=len(key))
        # Places within a group of equal shorter strings start at the group's own place.
        before = place[open_]
        group = np.flatnonzero(np.diff(before, prepend=~before[:1]) != 0)
        start = np.repeat(group, np.diff(group, append=len(key)))
        place[open_] = before + (np.repeat(first, size) - start).astype(np.uint64)
        open_ = open_[np.repeat(size > 1, size)]
        if width == length:
            twice = np.zeros(n, bool)
            twice[open_] = True
            return twice
        step = min(width, length - width)
        width += step
        open_ = open_[left[open_] >= width]
        key = (place[open_] << np.uint64(32)) | place[open_ + step]


def _runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edge[::2], edge[1::2]


def _compare(block: pa.Table) -> pa.Table:
    """The repeated bytes of a block's stretches: doc, start, span."""
    pieces = [np.frombuffer(x, np.uint8) for x in block["bytes"].to_pylist()]
    sizes = np.array([len(x) + 1 for x in pieces])
    begins = np.cumsum(sizes) - sizes
    text = np.full(sizes.sum(), BREAK, np.uint8)
    for at, piece in zip(begins, pieces):
        text[at:at + len(piece)] = piece
    whole = np.arange(len(text)) + LENGTH < np.repeat(begins + sizes, sizes)
    start, end = _runs_of(repeated_starts(text) & whole)
    owner = np.searchsorted(begins, start, "right") - 1
    return pa.table({"doc": block["doc"].to_numpy()[owner],
                     "start": block["start"].to_numpy()[owner] + start - begins[owner],
                     "span": end - start + LENGTH - 1})


def _find_stretches(texts: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, most_bytes=1 << 18)):
            text, *found = stretches(*text_bytes(part["text"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (part["doc"].to_numpy()[text], *found)],
                ["doc", "start", "span", "anchor", "content"])

    return texts.select("doc", "text").mapInArrow(find, _STRETCH)


def _cut_out(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Adds the bytes of the wanted stretches: doc, start, anchor, crowded, bytes."""
    lists = wanted.groupBy("doc").agg(F.collect_list(
        F.struct("start", "span", "anchor", "crowded")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, cuts in zip(*(batch[c] for c in ("doc", "text", "cuts"))):
                data, cuts = text.as_buffer().to_pybytes(), cuts.as_py()
                yield pa.RecordBatch.from_pylist(
                    [{"doc": doc.as_py(), "start": c["start"], "anchor": c["anchor"],
                      "crowded": c["crowded"], "bytes": data[c["start"]:c["start"] + c["span"]]}
                     for c in cuts])

    return texts.join(lists, "doc").select(
        "doc", "text", "cuts").mapInArrow(
        cut, "doc bigint, start bigint, anchor bigint, crowded boolean, bytes binary")


def _windows(crowded: DataFrame) -> DataFrame:
    """Every window of the given stretches by a 64-bit hash: window, doc, start."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, data in zip(*(batch[c].to_pylist() for c in ("doc", "start", "bytes"))):
                h = _run_hashes(np.frombuffer(data, np.uint8), LENGTH).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h), pa.array(np.full(len(h), doc)),
                     pa.array(start + np.arange(len(h)))], ["window", "doc", "start"])

    return crowded.select("doc", "start", "bytes").mapInArrow(
        split, "window bigint, doc bigint, start bigint")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte ranges covered by windows that occur elsewhere: doc, start, span; may overlap."""
    found = saved(_find_stretches(texts))
    again = found.groupBy("anchor").count().where("count > 1").select("anchor")
    found = saved(found.join(again, "anchor", "left_semi"))
    kinds = (found.groupBy("anchor", "content")
             .agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "start", "span")).alias("one")))
    kinds = saved(kinds.join(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")), "anchor")
                  .where("times > 1 or kinds > 1"))
    whole = found.join(kinds.where("times > 1").select("anchor", "content"),
                       ["anchor", "content"], "left_semi").select("doc", "start", "span")
    differ = saved(_cut_out(texts, kinds.where("kinds > 1").select(
        "one.*", "anchor", (F.col("kinds") > CROWD).alias("crowded"))))
    size = differ.where("not crowded").agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    blocks = F.pmod(F.xxhash64("anchor"), F.lit(math.ceil(size / BLOCK_BYTES) or 1))
    partly = (differ.where("not crowded").withColumn("block", blocks).groupBy("block")
              .applyInArrow(_compare, "doc bigint, start bigint, span bigint"))
    windows = _windows(differ.where("crowded"))
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = windows.join(again, "window", "left_semi").select(
        "doc", "start", F.lit(LENGTH).cast("bigint").alias("span"))
    return whole.union(partly).union(crowded)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of repeated passages: doc_id, n_bytes, n_removed,
    n_spans, kept.

    A byte goes if a 200-byte string that covers it also starts anywhere else in the corpus, in
    the same document or another one. Strings are judged on the input as a whole. ``kept`` is
    binary: a cut may fall inside a character. NULL texts count as empty. Rows that repeat
    another row repeat its text, so both lose it if it is long enough.
    """
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn(
        "doc", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts).groupBy("doc").agg(
        F.collect_set(F.struct("start", "span")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            rows = []
            for doc_id, text, spans in zip(*(part[c] for c in ("doc_id", "text", "spans"))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    start = spans.values.field("start").to_numpy()
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + spans.values.field("span").to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                rows.append((doc_id.as_py(), len(data), int(gone.sum()), len(_runs_of(gone)[0]),
                             data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 4 + (pa.binary(),))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
