"""A probabilistic suffix tree over words: contexts of varying length predict the next word.

The root is the distribution of all words. Below it stand contexts of one and two words, with the
next words seen at least twice after them. The tree grows with the corpus, so no machine holds it.
Texts stay in blocks of bounded size. A block sends its distinct words and word runs to buckets by
hash, with its own counts; a bucket adds up those of all blocks and answers each block in the order
of its question. A run stands in a bucket at most once a block, so common ones fill no task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import whole_text
from tidemark.llm.shared import saved
from tidemark.llm.words import run_hashes, slices, word_hashes

END = np.uint64(0xE0D)  # the token that closes every text
LEAST_TIMES = 2  # a next word seen once after a context tells nothing about the context
DISCOUNT = 0.75
BLOCK_TOKENS = 2_000_000
BUCKET_TOKENS = 4_000_000
BLOCKS = ("block bigint, n_tokens bigint, doc_ids array<bigint>, held_out array<boolean>, "
          "sizes array<bigint>, words binary, tokens binary")
QUESTIONS = "step string, bucket int, block bigint, keys binary, numbers binary"
ANSWERS = ("step string, bucket int, block bigint, numbers binary, "
           "n_tokens bigint, n_words bigint, n_once bigint")
SCORED = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
          "train_tokens bigint, base_score double, score double")


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(c, types[t]) for (name, t), c in zip(fields, columns)})


def _to_bytes(numbers: np.ndarray) -> bytes:
    """Compressed, after the size: first bytes of all numbers first, then second ones and so on."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _from_bytes(value: pa.Scalar, kind: type) -> np.ndarray:
    data = value.as_buffer()
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _sorted_to_bytes(keys: np.ndarray) -> bytes:
    """Steps between sorted keys are smaller numbers than the keys."""
    return _to_bytes(np.diff(keys, prepend=np.uint64(0)))


def _sorted_from_bytes(value: pa.Scalar) -> np.ndarray:
    return np.cumsum(_from_bytes(value, np.uint64), dtype=np.uint64)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after every text, and the number of tokens of each text."""
    words, first = word_hashes(texts)
    return np.insert(words, first[1:], END), np.diff(first) + 1


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of BLOCKS: texts as places in the block's own sorted word list."""
    number, waiting, n = TaskContext.get().partitionId() << 32, [], 0

    def block() -> pa.RecordBatch:
        words, at = np.unique(np.concatenate([w[1] for w in waiting]), return_inverse=True)
        one_list = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
        column = lambda name: one_list(pa.concat_arrays([w[0][name] for w in waiting]))
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([n]), column("doc_id"), column("held_out"),
             one_list(pa.array(np.concatenate([w[2] for w in waiting]))),
             pa.array([_sorted_to_bytes(words)], pa.binary()),
             pa.array([_to_bytes(at.astype(np.int32))], pa.binary())],
            [f.split()[0] for f in BLOCKS.split(", ")])

    for part in (p for b in batches for p in slices(b)):
        found, sizes = tokens(part["text"])
        if waiting and n + len(found) > BLOCK_TOKENS:
            yield block()
            number, waiting, n = number + 1, [], 0
        waiting.append((part.select(["doc_id", "held_out"]), found, sizes))
        n += len(found)
    if waiting:
        yield block()


class Block:
    """The texts of one block and what the buckets have answered so far.

    ``word``, ``pair`` and ``triple`` give for every token the place of the run that ends with it
    in the sorted ``words``, ``pairs`` and ``triples``; -1 where the text has no such run.
    """

    def __init__(self, block: pa.Table, answers: pa.Table) -> None:
        self.number = block["block"][0].as_py()
        self.doc_ids, self.held_out, sizes = (
            block[c].combine_chunks().flatten() for c in ("doc_ids", "held_out", "sizes"))
        sizes = sizes.to_numpy()
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.learn = ~self.held_out.to_numpy(zero_copy_only=False)[self.text]
        self.words = _sorted_from_bytes(block["words"][0])
        self.word = _from_bytes(block["tokens"][0], np.int32)
        self.place = np.arange(len(self.text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.answers = answers.sort_by("bucket")
        self.pairs, self.pair = self._runs(2, self.place >= 1)

    def _runs(self, length: int, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs, at = np.unique(run_hashes(self.words[self.word], length)[there[length - 1:]],
                             return_inverse=True)
        out = np.full(len(there), -1, np.int32)
        out[there] = at
        return runs, out

    def _answer(self, step: str) -> np.ndarray:
        rows = zip(self.answers["step"].to_pylist(), self.answers["numbers"])
        return np.concatenate([np.zeros(0, np.int64),
                               *(_from_bytes(v, np.int64) for s, v in rows if s == step)])

    def hear_counts(self) -> None:
        """How often all training texts have the words and pairs; triples that can occur twice."""
        self.word_times = self._answer("words") >> 1
        pairs = self._answer("pairs")
        self.pair_times, self.my_pairs = pairs >> 1, np.flatnonzero(pairs & 1)
        often = (self.pair >= 0) & (self.pair_times != 0)[self.pair] if len(self.pairs) else self.pair >= 0
        there = often & np.concatenate(([False], often[:-1])) & (self.place >= 2)
        self.triples, self.triple = self._runs(3, there)

    def hear_first(self) -> None:
        """What contexts of one word leave to the root (0: not in the tree), and triple counts."""
        self.word_rest = _left_over(self._answer("after words"), self.word_times)
        triples = self._answer("triples")
        self.triple_times, self.my_triples = triples >> 1, np.flatnonzero(triples & 1)

    def contexts(self) -> np.ndarray:
        """Which pairs can be contexts: seen often enough, and before another token here."""
        out = np.zeros(len(self.pairs), bool)
        out[self.pair[:-1][self.place[1:] >= 2]] = True
        return out & (self.pair_times != 0)

    def hear_second(self) -> None:
        """What contexts of two words leave to those of one."""
        self.pair_rest = np.zeros(len(self.pairs))
        asked = self.contexts()
        self.pair_rest[asked] = _left_over(self._answer("after pairs"), self.pair_times[asked])

    def after_word(self, root: np.ndarray) -> np.ndarray:
        """Probability of every token after the word before it, given those of the root."""
        return _after(root, self.word, self.word_times, self.word_rest, self.pair, self.pair_times)

    def after_pair(self, shorter: np.ndarray) -> np.ndarray:
        """Probability of every token after the two words before it."""
        return _after(shorter, self.pair, self.pair_times, self.pair_rest, self.triple, self.triple_times)


def _left_over(quarters: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The share that contexts leave to shorter ones, 0 for those outside the tree."""
    return np.where(quarters > 0, 1 - quarters / 4 / np.maximum(times, 1), 0.0)


def _after(shorter: np.ndarray, run: np.ndarray, run_times: np.ndarray, rest: np.ndarray,
           longer: np.ndarray, longer_times: np.ndarray) -> np.ndarray:
    """Adds one level: ``longer`` is a context in ``run`` (one token earlier) and its next word."""
    out = shorter.copy()
    if len(rest):
        context = np.concatenate(([-1], run[:-1]))
        # The first token of a text has no longer run and no context; the one before is an end.
        at = np.flatnonzero((context >= 0) & (rest[context] > 0))
        times = np.zeros(len(at))
        seen = longer[at] >= 0
        times[seen] = longer_times[longer[at[seen]]]
        here = np.maximum(times - DISCOUNT, 0) / run_times[context[at]]
        out[at] = here + rest[context[at]] * shorter[at]
    return out


def _evidence(run: np.ndarray, run_times: np.ndarray, longer: np.ndarray, longer_times: np.ndarray,
              mine: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Per context the sums that the divergence test needs, over the longer runs in ``mine``.

    Rows: count of the context, its next words, their counts, their counts times the log of count
    by shorter probability, their shorter probabilities.
    """
    one = np.zeros(len(longer_times), np.int64)  # a token that ends the run
    there = np.flatnonzero(longer >= 0)
    one[longer[there]] = there
    context, times, p = run[one[mine] - 1], longer_times[mine].astype(float), shorter[one[mine]]
    total = lambda x: np.bincount(context, x, len(run_times))
    return np.stack([run_times.astype(float), total(np.ones(len(mine))), total(times),
                     total(times * np.log(times / p)), total(p)])


def _count(rows: pa.Table, inverse: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Answers to counts: twice the sum over all blocks, plus one for the one block that gives the
    evidence of the run; 0 for runs of several words below LEAST_TIMES. Also returns the sums."""
    own = np.concatenate([_from_bytes(v, np.int64) for v in rows["numbers"]])
    times = np.bincount(inverse, own, len(first)).astype(np.int64)
    least = 1 if rows["step"][0].as_py() == "words" else LEAST_TIMES
    answers = np.where(times >= least, 2 * times, 0)
    out = answers[inverse]
    out[first] += answers > 0
    return out, times


def _test(rows: pa.Table, inverse: np.ndarray, n: int, starts: np.ndarray,
          least_gain: float) -> np.ndarray:
    """Answers to evidence: the discounted counts of a context's next words in quarters, which are
    whole numbers; 0 if the context fails the test.

    A context stays if the divergence of its next words from what the next shorter context
    predicts, times its count, is at least ``least_gain`` nats.
    """
    found = [_from_bytes(v, np.float64).reshape(6, -1) for v in rows["numbers"]]
    at = inverse[np.concatenate([f[0].astype(np.int64) + s for f, s in zip(found, starts)])]
    size, *sums = np.concatenate([f[1:] for f in found], axis=1)
    sizes = np.ones(n)
    sizes[at] = size
    words, times, logs, shorter = (np.bincount(at, x, n) for x in sums)
    rest = np.maximum(1 - times / sizes, 1e-12)
    gain = (logs - times * np.log(sizes)
            + sizes * rest * np.log(rest / np.maximum(1 - shorter, 1e-12)))
    quarters = np.rint(4 * (times - DISCOUNT * words)).astype(np.int64)
    return np.where((words > 0) & (gain >= least_gain), quarters, 0)[inverse]


def _ask(blocks: DataFrame, answers: list[DataFrame], bits: int, least_gain: float,
         questions: Callable[[Block], list[tuple[str, np.ndarray, np.ndarray]]]) -> DataFrame:
    """Sends each block's questions (step, sorted keys, counts or evidence) to 2 ** bits buckets
    and returns the answers."""

    def send(block: pa.Table, heard: pa.Table) -> pa.Table:
        if not block.num_rows:
            return _table(QUESTIONS, [])
        b, out = Block(block, heard), []
        for step, keys, numbers in questions(b):
            ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2 ** bits + 1, dtype=np.uint64))
            for bucket in np.flatnonzero(np.diff(ends)).tolist():
                part = numbers[..., ends[bucket]:ends[bucket + 1]]
                if part.ndim > 1:
                    some = np.flatnonzero(part[1])
                    part = np.concatenate((some[None].astype(float), part[:, some])).ravel()
                out.append((step, bucket, b.number,
                            _sorted_to_bytes(keys[ends[bucket]:ends[bucket + 1]]), _to_bytes(part)))
        return _table(QUESTIONS, out)

    def answer(rows: pa.Table) -> pa.Table:
        keys = [_sorted_from_bytes(v) for v in rows["keys"]]
        starts = np.cumsum([0, *map(len, keys)])
        _, first, inverse = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        step, stats = rows["step"][0].as_py(), (0, 0, 0)
        if step.startswith("after"):
            numbers = _test(rows, inverse, len(first), starts, least_gain)
        else:
            numbers, times = _count(rows, inverse, first)
            if step == "words":
                stats = tuple(int(x) for x in (times.sum(), (times > 0).sum(), (times == 1).sum()))
        return _table(ANSWERS, [
            (step, rows["bucket"][0].as_py(), block, _to_bytes(numbers[starts[i]:starts[i + 1]]),
             *(stats if i == 0 else (0, 0, 0))) for i, block in enumerate(rows["block"].to_pylist())])

    out = saved(_together(blocks, answers, send, QUESTIONS)
                .groupBy("step", "bucket").applyInArrow(answer, ANSWERS))
    out.count()  # Spark keeps the shuffle files of the latest query; now that is a small one.
    return out


def _together(blocks: DataFrame, answers: list[DataFrame],
              work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Runs ``work`` on every block with all answers to it."""
    if not answers:
        nothing = _table(ANSWERS, [])
        return blocks.mapInArrow(
            lambda batches: (out for b in batches for i in range(b.num_rows)
                             for out in work(pa.Table.from_batches([b.slice(i, 1)]), nothing).to_batches()), schema)
    heard = reduce(DataFrame.unionAll, answers)
    return blocks.groupBy("block").cogroup(heard.groupBy("block")).applyInArrow(work, schema)


def score_documents(docs: DataFrame, held_out: Column, least_gain: float = 20.0) -> DataFrame:
    """Log10 probabilities of every whole text under the tree and under single words.

    Learns from the rows where ``held_out`` is not true. A text's tokens are its words in lower
    case (A-Z) and one end. ``base_score`` adds one to every word's count; ``score`` is the
    tree's. Both know one symbol for all unseen words; in the tree it gets the share of words
    seen once. NULL texts count as empty and have the end alone. Rows with equal or NULL ids
    are separate texts. Without any training text all words are unseen.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    blocks = saved(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                               F.coalesce(held_out, F.lit(False)).alias("held_out"),
                               whole_text().alias("text")).mapInArrow(_to_blocks, BLOCKS))
    size = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(size, 1) / BUCKET_TOKENS)))

    def runs(b: Block) -> list[tuple[str, np.ndarray, np.ndarray]]:
        count = lambda at, n: np.bincount(at[b.learn & (at >= 0)], minlength=n)
        return [("words", b.words, count(b.word, len(b.words))),
                ("pairs", b.pairs, count(b.pair, len(b.pairs)))]

    counts = _ask(blocks, [], bits, least_gain, runs)
    n, known, once = (x or 0 for x in counts.agg(
        F.sum("n_tokens"), F.sum("n_words"), F.sum("n_once")).first())
    unseen = (once + 1) / (n + 2)

    def first(b: Block) -> list[tuple[str, np.ndarray, np.ndarray]]:
        b.hear_counts()
        times = np.bincount(b.triple[b.learn & (b.triple >= 0)], minlength=len(b.triples))
        root = b.word_times[b.word] / max(n, 1)
        return [("triples", b.triples, times), ("after words", b.words, _evidence(
            b.word, b.word_times, b.pair, b.pair_times, b.my_pairs, root))]

    level_one = _ask(blocks, [counts], bits, least_gain, first)

    def second(b: Block) -> list[tuple[str, np.ndarray, np.ndarray]]:
        b.hear_counts()
        b.hear_first()
        shorter = b.after_word(b.word_times[b.word] / max(n, 1))
        sums = _evidence(b.pair, b.pair_times, b.triple, b.triple_times, b.my_triples, shorter)
        asked = b.contexts()
        return [("after pairs", b.pairs[asked], sums[:, asked])]

    level_two = _ask(blocks, [counts, level_one], bits, least_gain, second)

    def score(block: pa.Table, heard: pa.Table) -> pa.Table:
        b = Block(block, heard)
        b.hear_counts()
        b.hear_first()
        b.hear_second()
        c = b.word_times[b.word]
        root = np.where(c > 0, (1 - unseen) * c / max(n, 1), unseen)
        total = lambda x: np.bincount(b.text, x, len(b.doc_ids))
        return pa.table({
            "doc_id": b.doc_ids, "held_out": b.held_out,
            "n_tokens": np.bincount(b.text, minlength=len(b.doc_ids)),
            "n_known": total(c > 0).astype(np.int64),
            "train_tokens": np.full(len(b.doc_ids), n, np.int64),
            "base_score": total(np.log10((c + 1) / (n + known + 1))),
            "score": total(np.log10(b.after_pair(b.after_word(root))))})

    return saved(_together(blocks, [counts, level_one, level_two], score, SCORED))
