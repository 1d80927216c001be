"""Exact search for the vectors with the largest inner product, by columnar branch and bound.

Vectors lie in blocks of vertical layout, one row of numbers per dimension. A search adds up the
products some dimensions at a time. After each step it keeps only the candidates that could still
reach the k-th best score, judged by the lengths of the parts that are not yet multiplied.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024  # vectors in a block
CELL_NUMBERS = 1 << 21  # numbers of each side that one task compares
STEP = 16  # dimensions multiplied between two looks at the bounds
QUERIES_AT_ONCE = 128


def _blocks(scale: int):
    """A function that packs (id, vector) batches as blocks of integers, one row a dimension."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            lengths = np.diff(lists.offsets.to_numpy())
            # A NULL component becomes NaN, so one test finds both.
            values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
            row = np.repeat(np.arange(len(ids)), lengths)
            sound = np.ones(len(ids), bool)
            sound[row[~np.isfinite(values)]] = False
            place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            block = np.zeros((lengths.max(initial=0), len(ids)))
            block[place, row] = np.where(np.isfinite(values), values, 0)
            block = block[:, sound]
            small = np.abs(block).max(initial=0) < 1 << 15
            block = block.astype(np.int16 if small else np.float64)
            if sound.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[sound]], pa.list_(pa.int64())), pa.array([block.tobytes()]),
                     pa.array([block.dtype.str])], ["ids", "numbers", "kind"])
    return pack


def _unpacked(cell: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and numbers (dimension by vector) of every block in a table."""
    for row in range(cell.num_rows):
        ids = cell["ids"][row].values.to_numpy()
        numbers = np.frombuffer(cell["numbers"][row].as_buffer(), cell["kind"][row].as_py())
        yield ids, numbers.reshape(-1, len(ids)).astype(float)


def _joined(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All blocks of a table as one; shorter vectors are filled up with zeros."""
    blocks = list(_unpacked(cell))
    width = max((len(numbers) for _, numbers in blocks), default=0)
    filled = [np.pad(numbers, ((0, width - len(numbers)), (0, 0))) for _, numbers in blocks]
    return (np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in blocks)]),
            np.hstack([np.zeros((width, 0)), *filled]))


def _left_over(numbers: np.ndarray) -> np.ndarray:
    """Length of each vector from every STEP-th dimension on; the last row is zero."""
    squares = np.add.reduceat(numbers ** 2, np.arange(0, len(numbers), STEP), axis=0)
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(numbers.shape[1])]))


class Best:
    """The k best candidates of one query so far; ties go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0), np.zeros(0, np.int64)

    @property
    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores) > self.k:
            high = scores >= np.partition(scores, -self.k)[-self.k]
            scores, ids = scores[high], ids[high]
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search(queries: tuple[np.ndarray, np.ndarray], blocks: Iterator[tuple[np.ndarray, np.ndarray]],
           k: int) -> list[Best]:
    """The k best candidates of every query, its own id left out."""
    asking, wanted = queries
    best = [Best(k) for _ in asking]
    for ids, numbers in blocks:
        width = min(len(wanted), len(numbers))  # missing dimensions count as zero
        ours, theirs = wanted[:width], numbers[:width]
        if not width:
            ours, theirs = np.zeros((1, len(asking))), np.zeros((1, len(ids)))
        # The heaviest dimensions first: what is left then bounds the scores more closely.
        order = np.argsort(-(ours ** 2).sum(axis=1) * (theirs ** 2).sum(axis=1), kind="stable")
        ours, theirs = ours[order], theirs[order]
        our_rest, their_rest = _left_over(ours), _left_over(theirs)
        for start in range(0, len(asking), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            first = ours[:STEP, part].T @ theirs[:STEP]
            for q, sums in enumerate(first, start):
                alive = np.flatnonzero(ids != asking[q])
                sums = sums[alive]
                for step in range(1, len(our_rest)):
                    # A little more than the bound, for the rounding of the lengths.
                    most = sums + our_rest[step, q] * their_rest[step, alive] * (1 + 1e-9)
                    stay = most >= best[q].least
                    alive, sums = alive[stay], sums[stay]
                    if step == len(our_rest) - 1 or not len(alive):
                        break
                    dims = slice(step * STEP, (step + 1) * STEP)
                    sums = sums + ours[dims, q] @ theirs[dims, alive]
                best[q].add(sums, ids[alive])
    return best


def largest_products(vectors: DataFrame, asks: Column, k: int = 10, scale: int = 1024,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For every row that ``asks``, the k other vectors with the largest inner product.

    Returns query_id, rank (from 1), vec_id and score. Each component x counts as
    floor(scale * x). Ties go to the smaller id, and a query with fewer than k candidates gets
    them all. Scores below 2^53 are exact, larger ones are rounded.

    Rows whose id or vector is NULL, or whose vector holds a NULL or a number that is not finite,
    take no part. Vectors may differ in length: missing components count as zero. Of rows with
    one id, the smallest vector asks, and each is a candidate for the other ids. An empty table
    gives no rows. Other columns are ignored.

    Queries and candidates are cut into blocks, dealt to cells of bounded size and compared there,
    each query with each candidate once; a query then has k rows a cell left to rank.
    """
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"), asks.alias("asks"))
    queries = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    numbers = F.coalesce(F.sum(F.size("vector")), F.lit(0))
    total, asked = rows.agg(numbers, F.coalesce(F.sum(F.when(F.col("asks"), F.size("vector"))), F.lit(0))).first()
    stripes, bands = (max(1, math.ceil(n / CELL_NUMBERS)) for n in (total, asked))

    def packed(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        blocks = side.select("id", "vector").mapInArrow(
            _blocks(scale), "ids array<bigint>, numbers binary, kind string")
        return blocks.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def compare(asking: pa.Table, candidates: pa.Table) -> pa.Table:
        queries = _joined(asking)
        best = search(queries, _unpacked(candidates), k)
        scores = np.concatenate([np.zeros(0), *(b.scores for b in best)])
        return pa.table({
            "query_id": np.repeat(queries[0], np.array([len(b.ids) for b in best], np.int64)),
            "vec_id": np.concatenate([np.zeros(0, np.int64), *(b.ids for b in best)]),
            "score": np.clip(scores, -2.0 ** 63, 2.0 ** 63 - 1024).astype(np.int64)})

    cells = packed(queries, "band", bands, "stripe", stripes).groupBy("band", "stripe").cogroup(
        packed(rows, "stripe", stripes, "band", bands).groupBy("band", "stripe"))
    found = cells.applyInArrow(compare, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
