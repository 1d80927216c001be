"""Quality by perplexity: texts that read unlike trusted ones, letter by letter, are rejected.

An interpolated modified Kneser-Ney model over bytes is trained on trusted text. Its count
tables are sharded DataFrames joined with each other and with the distinct byte runs that blocks
of documents hold, so neither the model nor the corpus has to fit one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import packed_blocks, unpacked
from tidemark.llm.columns import whole_text
from tidemark.llm.shared import saved, small_or_shuffled
from tidemark.llm.words import slices, text_bytes

ORDER = 5
MODELS = range(3)  # of the first half of the trusted texts, of the second half, and of both
BOTH = MODELS[-1]
EDGE = 10  # the line feed stands before and after every text


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text and one end each: itself and the ORDER - 1 bytes before, as
    one number with the oldest byte first; and the text it belongs to."""
    data, borders = text_bytes(texts)
    pad = ORDER - 1
    padded = np.insert(data, np.repeat(borders[:-1], pad), EDGE)
    padded = np.append(padded, np.full(8, EDGE, np.uint8))
    # Eight bytes from every place on, of which the first ORDER stay.
    runs = np.ndarray(len(padded) - 8, ">u8", padded, strides=(1,)) >> np.uint64(64 - 8 * ORDER)
    # The next text's first padding byte is this text's end, so each text has size + 1 runs.
    inside = np.ones(len(runs), bool)
    ends = borders[1:] + pad * np.arange(1, len(borders))
    inside[ends[:, None] - np.arange(1, pad)] = False
    return runs[inside].astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(borders) + 1)


def distinct_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in rising order, and how often each occurs."""
    return np.unique(runs, return_counts=True)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for b in batches for p in slices(b)):
        runs, text = byte_runs(part["text"])
        runs, times = distinct_runs(runs << 1 | part["half"].to_numpy()[text])
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs & 1), pa.array(runs >> 1), pa.array(times)], ["half", "run", "times"])


def kneser_ney(texts: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Three models of texts that have a ``half``, 0 or 1: of either half, and of all texts.

    They share their tables, two for each order from 1 to ORDER, with a column for every model:

    - run, share0 to share2: the discounted count of the run's last byte after the bytes before it
    - context, total0 to total2, rest0 to rest2: the count of all bytes after a context, and what
      the discounts leave to the next shorter context

    The longest runs are counted as they occur, shorter ones by how many different bytes stand
    before them.
    """
    halves = [F.coalesce(F.sum(F.when(F.col("half") == h, F.col("times"))), F.lit(0)) for h in (0, 1)]
    counts = [saved(texts.select("half", "text").mapInArrow(
        _count_runs, "half bigint, run bigint, times bigint").groupBy("run").agg(
        *[n.alias(f"times{m}") for m, n in enumerate([*halves, halves[0] + halves[1]])]))]
    for order in range(ORDER - 1, 0, -1):
        counts.insert(0, saved(counts[0].groupBy(_last_bytes(order).alias("run")).agg(
            *[F.count_if(F.col(f"times{m}") > 0).alias(f"times{m}") for m in MODELS])))
    return [_discounted(runs) for runs in counts]


def _last_bytes(order: int) -> Column:
    return F.col("run").bitwiseAND(F.lit((1 << 8 * order) - 1))


def _discounted(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two tables of one order."""
    seen = runs.agg(*[F.count_if(F.col(f"times{m}") == i) for m in MODELS for i in range(1, 5)]).first()
    cuts = []
    for m in MODELS:
        n = seen[4 * m:4 * m + 4]  # how many runs were counted once, twice, up to 4 times
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        cut = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) if n[i - 1] else 0.5
               for i in (1, 2, 3)]
        times = F.col(f"times{m}")
        cuts.append(F.when(times == 0, 0.0).when(times == 1, cut[0]).when(times == 2, cut[1])
                    .otherwise(cut[2]))
    shares = runs.select("run", *[(F.col(f"times{m}") - cuts[m]).alias(f"share{m}") for m in MODELS])
    return shares, runs.groupBy(F.shiftright("run", 8).alias("context")).agg(
        *[F.sum(f"times{m}").alias(f"total{m}") for m in MODELS],
        *[F.sum(cuts[m]).alias(f"rest{m}") for m in MODELS])


def _log_probabilities(runs: DataFrame, tables: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Adds ``logp0`` to ``logp2``, the natural log probability of each run's last byte under
    every model, order by order."""
    runs = runs.select("run", *[F.lit(1 / 256).alias(f"p{m}") for m in MODELS])
    for order, (shares, contexts) in enumerate(tables, 1):
        runs = (runs.withColumns({"key": _last_bytes(order), "context": F.shiftright(_last_bytes(order), 8)})
                .join(shares.withColumnRenamed("run", "key"), "key", "left")
                .join(contexts, "context", "left"))
        # A context that a model has not seen leaves everything to the next shorter one.
        runs = runs.select("run", *[
            F.when(F.col(f"total{m}") > 0, (F.coalesce(f"share{m}", F.lit(0.0)) + F.col(f"rest{m}")
                                            * F.col(f"p{m}")) / F.col(f"total{m}"))
            .otherwise(F.col(f"p{m}")).alias(f"p{m}") for m in MODELS])
    return runs.select("run", *[F.log(f"p{m}").alias(f"logp{m}") for m in MODELS])


def perplexities(docs: DataFrame, tables: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per document the perplexity per byte of its whole text: doc_id, lang, perplexity, unseen.

    ``perplexity`` is that under the model of all trusted texts. Documents with a ``half`` also
    get ``unseen``, that under the model of the other half; it is NULL for the others. An empty
    or NULL text has the end alone. NULL languages become the empty string.
    """
    blocks = packed_blocks(docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("lang", F.lit("")).alias("lang"), "text", "half"))

    def distinct(block: pa.Table) -> pa.Table:
        parts = [distinct_runs(byte_runs(p["text"])[0])[0] for p in unpacked(block)]
        runs = distinct_runs(np.concatenate(parts))[0]
        return pa.table({"block": pa.repeat(block["block"][0], len(runs)), "run": runs})

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["run"].to_numpy())
        runs = known["run"].to_numpy()[order]
        logp = np.stack([known[f"logp{m}"].to_numpy()[order] for m in MODELS])
        return pa.concat_tables(_scored(part, runs, logp) for part in unpacked(block))

    # Saved, as it is read twice: for the distinct runs of all blocks, and block by block.
    needed = saved(blocks.groupBy("block").applyInArrow(distinct, "block int, run bigint"))
    known = saved(_log_probabilities(needed.select("run").distinct(), tables))
    return blocks.groupBy("block").cogroup(needed.join(known, "run").groupBy("block")).applyInArrow(
        score, "doc_id bigint, lang string, perplexity double, unseen double")


def _scored(part: pa.RecordBatch, runs: np.ndarray, logp: np.ndarray) -> pa.Table:
    """Perplexities of some documents; ``logp`` has a row for each model, by the sorted ``runs``."""
    own, text = byte_runs(part["text"])
    # Sorted by run, each different run is looked up once. Runs take 40 bits, texts the other 24.
    pairs = np.sort(own.astype(np.uint64) << np.uint64(24) | text.astype(np.uint64))
    text = (pairs & np.uint64((1 << 24) - 1)).astype(np.int64)
    own, times = distinct_runs((pairs >> np.uint64(24)).astype(np.int64))
    at = np.repeat(np.searchsorted(runs, own), times)
    sizes = np.bincount(text, minlength=part.num_rows)
    half = part["half"].fill_null(-1).to_numpy()
    trusted = half[text] >= 0
    other = np.bincount(text[trusted], logp[1 - half[text[trusted]], at[trusted]], part.num_rows)
    return pa.table({
        "doc_id": part["doc_id"], "lang": part["lang"],
        "perplexity": np.exp(-np.bincount(text, logp[BOTH][at], part.num_rows) / sizes),
        "unseen": pa.array(np.exp(-other / sizes), mask=half < 0)})


def judge(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99,
          slack: float = 1.1) -> DataFrame:
    """Rejects documents whose perplexity is above their language's threshold.

    The model learns from every trusted document. The threshold is ``slack`` times the
    ``quantile`` of the perplexities of all trusted documents in that language, each under a
    model of the half of them that it is not in; equal texts are in the same half. A language
    without trusted documents takes the largest threshold; without any trusted document nothing
    is rejected. ``trusted`` has a doc_id column. Rows with equal ids are judged one by one.

    Returns doc_id, lang, perplexity, threshold, kept.
    """
    ids = small_or_shuffled(saved(trusted.select("doc_id").distinct().withColumn("good", F.lit(True))))
    docs = docs.select("doc_id", "lang", whole_text().alias("text")).join(ids, "doc_id", "left").withColumn(
        "half", F.when(F.col("good"), F.pmod(F.xxhash64("text"), F.lit(2))))
    scored = saved(perplexities(docs, kneser_ney(docs.where("good"))))
    limits = scored.where("unseen is not null").groupBy("lang").agg(
        (F.percentile_approx("unseen", quantile, 10_000) * slack).alias("threshold"))
    highest = limits.agg(F.max("threshold")).first()[0]
    threshold = F.coalesce("threshold", F.lit(highest).cast("double"))
    return scored.join(F.broadcast(limits), "lang", "left").select(
        "doc_id", "lang", "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("kept"))
