"""Documents in blocks of bounded size, for operators that look up corpus-wide numbers.

A block's distinct keys are far fewer than its tokens. Operators shuffle those, join them with
the corpus-wide table and bring the answers back to the block's own texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import slices


def packed_blocks(docs: DataFrame, block_mb: int = 32) -> DataFrame:
    """All columns of the documents, some megabytes of text to a row: texts, block.

    Many texts compressed together take much less of the shuffle than one by one; level 6 takes a
    sixth less than the default for about one CPU second per 50 MB. ``unpacked`` reads them in a task.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / (block_mb << 20)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
        for part in (p for b in batches for p in slices(b, most_bytes=1 << 21)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=zstd) as out:
                out.write_batch(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["texts"])

    return docs.mapInArrow(pack, "texts binary").withColumn(
        "block", F.pmod(F.xxhash64("texts"), F.lit(n)).cast("int"))


def unpacked(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """The documents of one block of ``packed_blocks``, in parts of bounded size."""
    for chunk in block["texts"].chunks:
        for texts in chunk:
            for batch in pa.ipc.open_stream(texts.as_buffer()):
                yield from slices(batch)
