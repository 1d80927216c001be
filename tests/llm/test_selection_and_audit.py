"""Exact vector search, resampling and the source audit against plain versions in Python.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import nearest, resampling, source_audit

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture
def small_cells(monkeypatch):
    """Limits so small that these few rows are spread over many tasks and stretches."""
    monkeypatch.setattr(nearest, "CELL_NUMBERS", 3000)
    monkeypatch.setattr(source_audit, "SHARD_CELLS", 40)
    monkeypatch.setattr(resampling, "STRETCH", 50)


def made_vectors() -> list[tuple[int | None, list[float | None] | None]]:
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in np.float32(v)] for v in rng.normal(0, 0.2, (400, 40))]
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(i, vectors[0]) for i in range(400, 430)]  # many ties
    rows += [(500, None), (501, [None] * 40), (600, vectors[1][:39] + [math.nan]), (502, [math.inf] * 40),
             (700, []), (503, vectors[2][:7]), (800, vectors[3] + [0.5]), (None, vectors[4]),
             (504, [30000.0] * 40), (900, vectors[0]), (900, vectors[0])]
    return rows


def test_largest_products(spark, small_cells):
    rows = made_vectors()
    sound = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v)]
    expected = set()
    for i, v in {i: v for i, v in sound if i % 100 == 0}.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in sound if j != i)[:10]
        expected |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)}
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    found = nearest.largest_products(df.repartition(4), F.col("vec_id") % 100 == 0).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (3, [2.0])], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") == 0
    assert [tuple(r) for r in nearest.largest_products(df, asks).collect()] == [(0, 1, 3, 2048 * 1024)]
    assert nearest.largest_products(df.where("false"), asks).collect() == []


def made_documents() -> list[tuple[int | None, str | None, str | None, str | None]]:
    rng = random.Random(8)
    words = ["The", "of", "É", "naïve", "x1", "42", "日本", *("".join(rng.choices("abcde", k=3)) for _ in range(60))]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", "\x00", "_"]) for _ in range(n))
    rows = [(i, prose(rng.choice([3, 19, 25, 60])), rng.choice(["en", "fr"]), rng.choice("abc")) for i in range(150)]
    return rows + [(200, None, "en", None), (201, "", None, "a"), (202, "word", None, "b"), (203, "...", "de", "a"),
                   (204, "z" * 500, "en", "a"), (205, prose(900), "en", "d"), (205, "copy " * 30, "en", "d"),
                   (205, "copy " * 30, "en", "d"), (None, prose(30), "en", "a")]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(*r, "clash") for r in made_documents()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, rank string").repartition(3)


def runs(text: str | None, longest: int) -> list[bytes]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resample(spark, documents, small_cells, longest):
    target = ["the of the NAÏVE", None, "abc x1 x1", "nothing else like it"]
    bucket = lambda run: zlib.crc32(run) % 500
    s = Counter(bucket(r) for _, t, *_ in made_documents() for r in runs(t, longest))
    t = Counter(bucket(r) for text in target for r in runs(text, longest))
    ratio = lambda b: (t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))
    scored = []
    for i, text, *_ in made_documents():
        weight = sum(math.floor(1000 * math.log(ratio(bucket(r)))) for r in runs(text, longest))
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((len(runs(text, 1)) >= 20, score, i, len(runs(text, longest)), weight))
    fitting = sorted((-score, -1 if i is None else i) for fits, score, i, *_ in scored if fits)
    drawn = {n: (i, -score) for n, (score, i) in enumerate(fitting[:len(fitting) * 30 // 100], 1)}

    found = resampling.resample(documents, spark.createDataFrame([(x,) for x in target], "text string"),
                                percent=30, longest=longest, buckets=500).collect()
    assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in found) == Counter(
        (i, n, weight, score) for _, score, i, n, weight in scored)
    ranks = {r["rank"]: (-1 if r["doc_id"] is None else r["doc_id"], r["score"]) for r in found if r["rank"]}
    assert ranks == drawn and len(ranks) > 5


def test_resample_without_documents(spark, documents):
    none = documents.where("false")
    assert resampling.resample(none, documents).collect() == []
    assert len(resampling.resample(documents, none).collect()) == len(made_documents())


def test_audit_sources(documents, small_cells):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in made_documents():
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    expected = set()
    far = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, docs in held.items():
        kept = sorted(t for t, n in docs.items() if n >= 10)
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        total = sum(groups.values(), Counter())

        def share(c: Counter) -> list[int]:
            n = sum(c[t] for t in kept) + 2 * len(kept)
            return [1 + 10 ** 9 * (c[t] + 2) // n for t in kept]

        for s, c in groups.items():
            pairs = [(-sum(map(far, share(c), share(groups[o]))), o) for o in groups if o != s]
            terms = [(-far(p, q), t) for t, p, q in zip(kept, share(c), share(total)) if c[t] and p > q]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                expected |= {(lang, s, part, item, -v, n) for n, (v, item) in enumerate(rows, 1)}
    found = source_audit.audit_sources(documents).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert {r["part"] for r in found} == {"pair", "term"}


def test_audit_of_nothing(documents):
    assert source_audit.audit_sources(documents.where("false")).collect() == []


def test_shares_stay_exact_for_huge_counts():
    counts, total = np.array([[9 * 10 ** 14], [7]]), np.array([9 * 10 ** 14 + 7])
    whole = int(total[0]) + 4
    assert source_audit.shares(counts, total, 2).ravel().tolist() == [
        1 + 10 ** 9 * (int(c) + 2) // whole for c in counts.ravel()]
