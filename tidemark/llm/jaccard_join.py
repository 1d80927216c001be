"""Documents that share most of their word runs, joined exactly at any size.

Two sets x and y with a Jaccard similarity of 85 %, say, differ in at most 15/85 of the elements
of either. Each set is cut into bins by element hash; a difference of d elements leaves all but d
bins equal, so the first d + 1 bins of both sets, in any order common to all sets, have one in
common. Sets that share such a bin form a block.

Large groups of near copies are joined first, by one comparison for each set and then one for
each component. Every block that still holds separate components is searched with a signature
tree, which compares what it cannot rule out and returns only links that join two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected
from tidemark.llm.shared import saved, small_or_shuffled
from tidemark.llm.words import mix, run_hashes, slices, word_hashes

FANOUT = 8
# Sets and elements searched by one tree; larger blocks are cut and searched part by part.
BLOCK = 4096
BLOCK_ELEMENTS = 1 << 21
HOT = 500  # bins held by more than one set in HOT come last in the common order


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The distinct hashed runs of ``length`` words of each text; fewer words make one run."""
    words, first = word_hashes(texts)
    runs = run_hashes(words, length)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= length:
            yield np.unique(runs[a:b - length + 1])
        else:
            yield run_hashes(words[a:b], b - a) if b > a else words[:0]


def set_id(elements: np.ndarray) -> int:
    """A number that equal sets share."""
    return int(mix(np.array([mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))]))
               .view(np.int64)[0])


def bins(elements: np.ndarray, share: int) -> tuple[list[np.ndarray], int]:
    """Hashes of a set's bins, for every size class in which it may have partners, and the
    number of elements in which a partner can differ.

    Size classes are powers of two. A set just below the next class also takes part there. There
    are enough bins for more of them to hold elements than a partner can change. Bins with more
    elements have smaller numbers: unrelated texts share single elements, hardly ever full bins.
    """
    n = len(elements)
    differ = (100 - share) * n // share
    size_class = n.bit_length() - 1
    classes = [size_class] + [size_class + 1] * (100 * n >= share * 2 ** (size_class + 1))
    out = []
    for c in classes:
        at = (elements >> np.uint64(20)) % np.uint64(max(3 * 2 ** c * (100 - share) // share, 16))
        order = np.argsort(at, kind="stable")
        borders = np.flatnonzero(np.diff(at[order], prepend=np.uint64(2**63)))
        content = np.add.reduceat(mix(elements)[order], borders)
        held = np.minimum(np.diff(borders, append=n), 255).astype(np.uint64)
        out.append(mix(content + mix(at[order][borders] + np.uint64(c << 32))) >> np.uint64(8)
                   | (np.uint64(255) - held) << np.uint64(56))
    return out, differ


def _first_bins(docs: DataFrame, words: int, share: int) -> DataFrame:
    """The bins by which sets meet: bin, set_id. Equal texts of a task give their bins once."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            found = [x for s in shingle_sets(part["text"], words)
                     if len(s) for x in bins(s, share)[0]]
            keys, times = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]),
                                    return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys[times > 1].view(np.int64)),
                                              pa.array(times[times > 1])], ["bin", "times"])

    texts = docs.select("text")
    hot = (texts.mapInArrow(repeated, "bin bigint, times bigint").groupBy("bin")
           .agg(F.sum("times").alias("times")).where(F.col("times") >= max(20, docs.count() / HOT)))
    # At most HOT times the bins of an average text; they only order the bins.
    last = np.sort(hot.select("bin").toPandas()["bin"].to_numpy(np.int64).view(np.uint64))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for part in (p for b in batches for p in slices(b)):
            keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for s in shingle_sets(part["text"], words):
                if (100 - share) * len(s) < share or (own := set_id(s)) in done:
                    continue
                done.add(own)
                found, differ = bins(s, share)
                for x in found:
                    late = np.isin(x, last, kind="sort") if len(last) else np.zeros(len(x), bool)
                    x = x[np.lexsort((x, late))][:differ + 1]
                    if len(x) <= differ:  # too few bins to be sure of a common one
                        x = np.append(x, np.uint64(len(s).bit_length()))
                    keys.append(x)
                    owners.append(np.full(len(x), own))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)),
                                              pa.array(np.concatenate(owners))], ["bin", "set_id"])

    return texts.mapInArrow(emit, "bin bigint, set_id bigint")


class SignatureTree:
    """Nodes by level, leaves first. A node has the size range of its sets, the OR of their
    bitmaps, the most elements that one of them lost to shared bits, and the component of all
    of them (-1 if they differ)."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray, components: np.ndarray,
                 share: int):
        self.share = share
        lost = sizes - np.bitwise_count(bitmaps).sum(axis=1)
        self.levels = [(sizes, sizes, bitmaps, lost, components)]
        while len(self.levels[-1][0]) > 1:
            low, high, bits, lost, comp = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            a, b = np.minimum.reduceat(comp, at), np.maximum.reduceat(comp, at)
            self.levels.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.bitwise_or.reduceat(bits, at), np.maximum.reduceat(lost, at),
                                np.where(a == b, a, -1)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether sets below nodes a and b can be similar and are not yet connected."""
        low, high, bits, lost, comp = self.levels[level]
        share = self.share
        overlap = np.bitwise_count(bits[a] & bits[b]).sum(axis=1) + np.minimum(lost[a], lost[b])
        return ((100 * high[a] >= share * low[b]) & (100 * high[b] >= share * low[a])
                & ((100 + share) * overlap >= share * (low[a] + low[b]))
                & ((comp[a] != comp[b]) | (comp[a] < 0)))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that no node above them ruled out, by a walk down both sides at once."""
        top = len(self.levels) - 1
        stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        step = np.arange(FANOUT)
        while stack:
            level, a, b = stack.pop()
            if len(a) > 1 << 14:
                half = len(a) // 2
                stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            fits = self.possible(level, a, b)
            a, b = a[fits], b[fits]
            if not level:
                yield a[a < b], b[a < b]
            elif len(a):
                x = np.repeat(a[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
                y = np.tile(b[:, None] * FANOUT + step, (1, FANOUT)).ravel()
                ok = (x <= y) & (y < len(self.levels[level - 1][0]))
                stack.append((level - 1, x[ok], y[ok]))


def bitmap(elements: np.ndarray) -> bytes:
    """One bit for each element. The width grows with the set's size class, so that a long text
    leaves as many bits empty as a short one."""
    width = max(64, 4 << len(elements).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(elements >> np.uint64(8)) % np.uint64(width)] = 1
    return np.packbits(bits).tobytes()


def same_width(bitmaps: list[bytes]) -> np.ndarray:
    """The bitmaps as rows of one array, wider ones folded to the width of the narrowest."""
    widths = np.array([len(b) for b in bitmaps])
    words = widths.min() // 8
    out = np.empty((len(bitmaps), words), np.uint64)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        rows = np.frombuffer(b"".join(bitmaps[i] for i in at), np.uint64)
        out[at] = np.bitwise_or.reduce(rows.reshape(len(at), -1, words), axis=1)
    return out


def open_sets(block: pa.Table, share: int) -> pa.Table:
    """The sets of a block that may be similar to one of another component, by bitmaps alone."""
    block = block.sort_by("size")
    components = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
    tree = SignatureTree(block["size"].to_numpy(), same_width(block["bitmap"].to_pylist()),
                         components, share)
    wanted = np.zeros(len(block), bool)
    for a, b in tree.pairs():
        wanted[a] = wanted[b] = True
    return block.drop_columns(["size", "bitmap"]).filter(pa.array(wanted))


def joining_links(block: pa.Table, share: int) -> pa.Table:
    """Links between similar sets of a block that join its components, one less than sets at most."""
    block = block.sort_by("set_id")
    sets = [np.asarray(x.values).view(np.uint64) for x in block["elements"].combine_chunks()]
    # The same order in every block, so that blocks with common members find the same links.
    order = np.argsort([len(x) for x in sets], kind="stable")
    sets = [sets[i] for i in order]
    ids = block["set_id"].to_numpy()[order]
    component = np.unique(block["component"].to_numpy()[order], return_inverse=True)[1]
    sizes = np.array([len(x) for x in sets])
    tree = SignatureTree(sizes, same_width([bitmap(x) for x in sets]), component.copy(), share)
    distinct, number = np.unique(np.concatenate(sets), return_inverse=True)
    numbers = np.split(number, np.cumsum(sizes)[:-1])
    held = np.zeros(len(distinct), bool)
    links = []
    for left, right in tree.pairs():
        by_left = np.argsort(left, kind="stable")
        heads, starts = np.unique(left[by_left], return_index=True)
        for a, others in zip(heads, np.split(right[by_left], starts[1:])):
            others = others[component[others] != component[a]]
            if not len(others):
                continue
            held[numbers[a]] = True
            common = np.array([np.count_nonzero(held[numbers[b]]) for b in others])
            held[numbers[a]] = False
            similar = 100 * common >= share * (sizes[a] + sizes[others] - common)
            for b in others[similar]:
                if component[b] != component[a]:
                    links.append((ids[a], ids[b]))
                    component[component == component[b]] = component[a]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _may_be_similar(pairs: DataFrame, holders: DataFrame, share: int) -> DataFrame:
    """The pairs (a, b) that sizes and bitmaps do not rule out."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [batch[c].to_pylist() for c in ("a_map", "b_map")]
            sizes = [batch[c].to_numpy() for c in ("a_size", "b_size")]
            widths = np.array([min(len(x), len(y)) for x, y in zip(*maps)])
            fits = np.zeros(batch.num_rows, bool)
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                tree = SignatureTree(np.concatenate([s[at] for s in sizes]),
                                     same_width([m[i] for m in maps for i in at]),
                                     np.arange(2 * len(at)), share)
                fits[at] = tree.possible(0, np.arange(len(at)), np.arange(len(at), 2 * len(at)))
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    side = lambda x: holders.select(F.col("set_id").alias(x), F.col("size").alias(f"{x}_size"),
                                    F.col("bitmap").alias(f"{x}_map"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(test, "a bigint, b bigint")


def _elements(wanted: DataFrame, holders: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The elements of the wanted sets, from one document that holds each: set_id, elements."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            sets = list(shingle_sets(part["text"], words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["set_id", "elements"])

    owners = saved(wanted.distinct().join(holders, "set_id").select("doc_id"))
    # A repeated doc_id may bring in other texts, and their sets, too.
    return saved(docs.join(small_or_shuffled(owners), "doc_id", "left_semi").select("text")
                 .mapInArrow(build, "set_id bigint, elements array<bigint>")
                 .dropDuplicates(["set_id"]))


def _similar(pairs: DataFrame, holders: DataFrame, docs: DataFrame, words: int,
             share: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by their elements."""
    near = saved(_may_be_similar(pairs, holders, share))
    sets = _elements(near.select(F.explode(F.array("a", "b")).alias("set_id")), holders, docs, words)
    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("elements").alias(f"{x}_elements"))
    common = F.size(F.array_intersect("a_elements", "b_elements"))
    union = F.size("a_elements") + F.size("b_elements") - common
    return saved(near.join(side("a"), "a").join(side("b"), "b")
                 .where(common * 100 >= union * share).select("a", "b"))


def _grouped(holders: DataFrame, links: DataFrame) -> DataFrame:
    """Every set with its component so far: set_id, size, component."""
    groups = connected(links).withColumnRenamed("node", "set_id")
    return saved(holders.select("set_id", "size").join(groups, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")))


def _next_pairs(met: DataFrame, groups: DataFrame) -> DataFrame:
    """For each component, the pair (a, b) with another component that shares the most bins."""
    side = lambda x: groups.select(F.col("set_id").alias(x), F.col("component").alias(f"{x}_group"))
    return (met.join(side("a"), "a").join(side("b"), "b").where("a_group != b_group")
            .groupBy("b_group").agg(F.max(F.struct("times", "a", "b")).alias("best"))
            .select("best.a", "best.b"))


def _search_blocks(members: DataFrame, groups: DataFrame, holders: DataFrame, docs: DataFrame,
                   words: int, share: int) -> DataFrame:
    """Links (a, b) that join the components left in any block, by signature trees."""
    placed = members.select("bin", "set_id").join(groups, "set_id")
    # Blocks with equal members count once.
    blocks = (placed.groupBy("bin").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("elements"),
        F.expr("bit_xor(xxhash64(set_id))").alias("who"))
        .where("low != high").groupBy("who", "n", "elements").agg(F.min("bin").alias("bin"))
        .select("bin", F.ceil(F.greatest(F.col("n") / BLOCK, F.col("elements") / BLOCK_ELEMENTS))
                .alias("parts")))
    searched = (placed.join(blocks, "bin")
                .withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
                .select("bin", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                        "set_id", "component")
                .join(holders.select("set_id", "size", "bitmap"), "set_id"))
    left = saved(searched.groupBy("bin", "i", "j").applyInArrow(
        lambda block: open_sets(block, share),
        "bin bigint, i bigint, j bigint, set_id bigint, component bigint"))
    sets = _elements(left.select("set_id"), holders, docs, words)
    return saved(left.join(sets, "set_id").groupBy("bin", "i", "j").applyInArrow(
        lambda block: joining_links(block, share), "a bigint, b bigint").distinct())


def similar_documents(docs: DataFrame, words: int = 5, share: int = 80) -> DataFrame:
    """Every document with its group of near copies: doc_id, n_shingles, component_id.

    A document's set holds its distinct runs of ``words`` words, in lower case (A-Z); with fewer
    words the whole sequence is one run. Documents link when their sets share at least ``share``
    percent of their union; ``component_id`` is the smallest doc_id reachable over links. Equal sets are
    compared once, whatever their number.

    NULL texts and texts without words have empty sets and link with nothing. Rows with a NULL
    doc_id are left out; rows that repeat an id are returned as they come.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            sets = list(shingle_sets(part["text"], words))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) for s in sets], pa.int64()),
                 pa.array([bitmap(s) for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_id", "bitmap"])

    sizes = saved(docs.mapInArrow(
        measure, "doc_id bigint, n_shingles bigint, set_id bigint, bitmap binary"))
    holders = sizes.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"),
        F.max("bitmap").alias("bitmap"))

    rows = saved(_first_bins(docs, words, share))
    blocks = (rows.groupBy("bin").agg(F.min("set_id").alias("head"), F.max("set_id").alias("last"))
              .where("head != last").select("bin", "head"))
    members = saved(rows.join(blocks, "bin").distinct())
    met = saved(members.where("set_id != head").groupBy(
        F.col("head").alias("a"), F.col("set_id").alias("b")).agg(F.count(F.lit(1)).alias("times")))

    first = saved(met.groupBy("b").agg(F.max(F.struct("times", "a")).alias("best"))
                  .select("best.a", "b"))
    links = _similar(first, holders, docs, words, share)
    groups = _grouped(holders, links)
    second = _next_pairs(met.join(first, ["a", "b"], "left_anti"), groups)
    links = links.union(_similar(second, holders, docs, words, share))
    groups = _grouped(holders, links)
    links = links.union(_search_blocks(members, groups, holders, docs, words, share))

    groups = connected(links).withColumnRenamed("node", "set_id")
    named = holders.join(groups, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    owners = named.join(smallest, "component").select("set_id", "component_id")
    alone = F.col("n_shingles") == 0
    return sizes.join(owners, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
