"""Every text operator against a plain version in Python, over small rows made for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (archives, components, decontaminate, exact_dedup, jaccard_join,
                          line_dedup, pieces, quality, repeats, suffix_tree_lm, url_lists)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = str.maketrans(UPPER, UPPER.lower())
SPACE = " \t\n\x0b\x0c\r"


def made_texts() -> dict[int, str | None]:
    """Invented texts: NULL, empty, blank, short, long, equal, nearly equal, sharing passages."""
    rng = random.Random(5)
    words = ["Éa", "the", "of"] + ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, long = prose(60), prose(6000)
    texts = [None, "", " \n\t", "one", "One", "two words", "a b c", "\n\n", "▁ x  y ", "日本語 ☃",
             passage, long, long.replace("the", "of", 1), "x" * 900, "shared line number one\n" * 3]
    for i in range(12):
        base = prose(150)
        changed = base.split(" ")
        changed[i * 7] = "changed"
        texts += [base, base.upper().translate(LOWER), " ".join(changed),
                  f"{prose(30)} {passage} {prose(20)}\nShared line number one \r\n{prose(9)}"]
    return dict(enumerate(texts, 1))


TEXTS = made_texts()
PLAIN = {i: t or "" for i, t in TEXTS.items()}
sha = lambda x: hashlib.sha256(x if isinstance(x, bytes) else x.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "s", 0, "clash") for i, t in TEXTS.items()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, n_dropped string"
    ).repartition(5)


def by_id(df) -> dict:
    rows = df.collect()
    out = {r["doc_id"]: r for r in rows}
    assert len(out) == len(rows) == len(TEXTS)
    return out


def test_exact_copies(docs):
    for keep, pick in (("smallest", min), ("largest", max)):
        for i, r in by_id(exact_dedup.exact_copies(docs, keep)).items():
            same = [j for j, t in PLAIN.items() if t.translate(LOWER) == PLAIN[i].translate(LOWER)]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (pick(same), len(same), i == pick(same))


def test_repeated_lines(docs):
    owner: dict[str, int] = {}
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for i, t in PLAIN.items():
        for line in t.split("\n"):
            if len(key(line)) >= 10:
                owner.setdefault(key(line), i)
    for i, r in by_id(line_dedup.drop_repeated_lines(docs)).items():
        lines = PLAIN[i].split("\n")
        stay = [x for x in lines if owner.get(key(x), i) == i]
        assert (r["text"], r["n_lines"], r["n_dropped"]) == ("\n".join(stay), len(lines), len(lines) - len(stay))
        assert r["source"] == "s"


def test_contaminated(spark, docs):
    items = [(1, TEXTS[11]), (2, None), (3, "A, b: C!"), (4, "words that nothing else here holds at all")]
    found = decontaminate.contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))

    def runs(text):
        w = re.findall(r"[^\W_]+", text.lower())
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    expected = {(i, item) for item, text in items for own in [runs(text or "")] if own
                for i, t in PLAIN.items() if len(own & runs(t)) >= 0.8 * len(own)}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert len(expected) > 12


@pytest.mark.parametrize(("words", "share"), [(4, 85), (5, 80)])
def test_similar_documents(docs, words, share):
    def runs(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        return {tuple(w[i:i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set()

    sets = {i: runs(t) for i, t in PLAIN.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= share * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    got = by_id(jaccard_join.similar_documents(docs, words, share))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(sets[i]), group[i]) for i in sets}


def test_signature_tree_loses_no_similar_pair():
    rng = np.random.default_rng(2)
    base = [rng.integers(0, 2**63, 120, dtype=np.uint64) for _ in range(20)]
    sets = [np.unique(np.append(b[:rng.integers(100, 120)], rng.integers(0, 2**63, 3, dtype=np.uint64)))
            for b in base for _ in range(5)]
    sets.sort(key=len)
    maps = jaccard_join.same_width([jaccard_join.bitmap(s) for s in sets])
    tree = jaccard_join.SignatureTree(np.array([len(s) for s in sets]), maps, np.arange(len(sets)), 85)
    found = {(int(a), int(b)) for x, y in tree.pairs() for a, b in zip(x, y)}
    similar = {(a, b) for b in range(len(sets)) for a in range(b)
               if 100 * (n := len(np.intersect1d(sets[a], sets[b]))) >= 85 * (len(sets[a]) + len(sets[b]) - n)}
    assert similar and similar <= found and len(found) < 1000


@pytest.mark.parametrize("size", [7, 120, 5000])
def test_a_block_returns_only_links_that_join_components(size):
    """Chains of near copies, made up here, some of them just across a border of size classes."""
    rng = np.random.default_rng(size)
    sets = []
    for _ in range(6):
        now = rng.integers(0, 2**63, size, dtype=np.uint64)
        for _ in range(8):
            sets.append(np.unique(now))
            now = np.append(now[size // 20:], rng.integers(0, 2**63, size // 15 + 1, dtype=np.uint64))
    ids = np.arange(len(sets)) * 3
    table = pa.table({"set_id": ids, "component": ids, "size": [len(s) for s in sets],
                      "bitmap": [jaccard_join.bitmap(s) for s in sets]})
    open_sets = jaccard_join.open_sets(table, 80)["set_id"].to_pylist()
    links = jaccard_join.joining_links(pa.table({
        "set_id": open_sets, "component": open_sets,
        "elements": pa.array([sets[i // 3].view(np.int64) for i in open_sets], pa.list_(pa.int64()))}), 80)

    def groups(pairs):
        group = {int(i): int(i) for i in ids}
        for a, b in pairs:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
        return group

    similar = [(3 * a, 3 * b) for b in range(len(sets)) for a in range(b)
               if 100 * (n := len(np.intersect1d(sets[a], sets[b]))) >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    got = list(zip(links["a"].to_pylist(), links["b"].to_pylist()))
    assert groups(got) == groups(similar)
    assert 0 < len(got) == len(sets) - len(set(groups(similar).values()))
    assert len(open_sets) <= len(sets)


def test_line_removal_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(1, "a line held twice", "x", 5), (2, "a line held twice\nown", "y", 6)],
                                 "doc_id long, text string, words string, bitmap int")
    got = line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "a line held twice", "x", 5, 1, 0), (2, "own", "y", 6, 2, 1)]


def test_url_hosts(spark):
    hosts = {"http://[::1]/a": "[::1]", "https://u:p@[2001:DB8::2]:80/": "[2001:db8::2]",
             "HTTP://A.Example.:8080?q": "a.example", "ftp://a.b/": "", "http:///x": ""}
    got = spark.createDataFrame([(u,) for u in hosts], "url string").select(
        "url", url_lists.url_host(F.col("url")).alias("host")).collect()
    assert {r["url"]: r["host"] for r in got} == hosts


def test_connected_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 99)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 99: 90}


def test_remove_repeats(docs):
    data = {i: t.encode() for i, t in PLAIN.items()}
    seen = Counter(d[i:i + 200] for d in data.values() for i in range(len(d) - 199))
    for i, r in by_id(repeats.remove_repeats(docs)).items():
        gone = np.zeros(len(data[i]), bool)
        for at in range(len(data[i]) - 199):
            if seen[data[i][at:at + 200]] > 1:
                gone[at:at + 200] = True
        assert (r["n_removed"], bytes(r["kept"])) == (
            gone.sum(), np.frombuffer(data[i], np.uint8)[~gone].tobytes())


def test_crowded_anchors_give_the_same_result(docs, monkeypatch):
    usual = by_id(repeats.remove_repeats(docs))
    monkeypatch.setattr(repeats, "CROWD", 1)
    assert by_id(repeats.remove_repeats(docs)) == usual


def test_pieces_round_trip(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, r in by_id(pieces.encode_documents(docs, path)).items():
        expected = library.encode(PLAIN[i], add_eos=True)
        assert (r["ids"], r["decoded"]) == (expected, library.decode(expected))


def test_language_model(docs):
    got = by_id(suffix_tree_lm.score_documents(docs, F.col("doc_id") % 4 == 0))
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", t.translate(LOWER)) + [None] for i, t in PLAIN.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    n, v = counts.total(), len(counts)
    for i, r in got.items():
        base = sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in tokens[i])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(tokens[i]), sum(w in counts for w in tokens[i]), n)
        assert r["base_score"] == pytest.approx(base) and r["score"] <= 0


def test_language_model_predicts_held_out_word_order(spark):
    # Made-up words in fixed pairs: the first of a pair is random, the second follows from it.
    rng = random.Random(3)
    text = lambda: " ".join(f"first{k} second{k}" for k in rng.choices(range(30), k=60))
    frame = spark.createDataFrame([(i, text()) for i in range(80)], "doc_id long, text string")
    rows = suffix_tree_lm.score_documents(frame, F.col("doc_id") % 4 == 0).where("held_out").collect()
    # Knowing the second words halves the text's information.
    assert len(rows) == 20 and all(r["score"] > 0.65 * r["base_score"] for r in rows)


def test_short_items_are_found_inside_longer_documents(spark):
    texts = {1: "Well, the red fox ran over the hill.", 2: "red fox", 3: "the fox is red and ran away", 4: "Fox"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Red fox!"), (2, "fox"), (3, "the red fox ran"), (4, "")],
                                  "item_id long, text string")
    got = decontaminate.contaminated(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [
        (1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 2), (4, 2)]


def test_language_model_keeps_rare_contexts_of_a_large_corpus(spark):
    # Made-up words: phrases seen a few times each, far below one in 10,000 tokens.
    rng = random.Random(4)
    texts = [[f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(700)] for _ in range(120)]
    for k in range(200):
        for text in rng.sample(texts, 7):
            text += [f"first{k}", f"middle{k % 2}", f"last{k}"]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = suffix_tree_lm.score_documents(frame.repartition(4), F.col("doc_id") % 4 == 0).collect()

    texts = [t + [None] for t in texts]
    runs = Counter(tuple(t[i:i + k]) for j, t in enumerate(texts) if j % 4
                   for k in (1, 2, 3) for i in range(len(t) - k + 1))
    n = sum(c for run, c in runs.items() if len(run) == 1)
    unseen = (sum(c == 1 for run, c in runs.items() if len(run) == 1) + 1) / (n + 2)
    tree = {}

    def probability(context, word, root):
        if not context:
            return root
        shorter = probability(context[1:], word, root)
        following, left_over = tree.get(context, ({}, 1))
        return following.get(word, 0) + left_over * shorter

    for length in (1, 2):
        found = {}
        for run, c in runs.items():
            if len(run) == length + 1 and c >= 2:
                found.setdefault(run[:-1], {})[run[-1]] = c
        for context, following in found.items():
            size = runs[context]
            p = {w: probability(context[1:], w, runs[w,] / n) for w in following}
            rest = max(1 - sum(following.values()) / size, 1e-12)
            gain = (sum(c * np.log(c / size / p[w]) for w, c in following.items())
                    + size * rest * np.log(rest / max(1 - sum(p.values()), 1e-12)))
            if gain >= 20:
                probs = {w: (c - 0.75) / size for w, c in following.items()}
                tree[context] = probs, 1 - sum(probs.values())
    assert {len(c) for c in tree if runs[c] < 1e-4 * n} == {1, 2} and len(got) == len(texts)
    for r in got:
        text = texts[r["doc_id"]]
        root = [(1 - unseen) * runs[w,] / n or unseen for w in text]
        assert r["score"] == pytest.approx(sum(
            np.log10(probability(tuple(text[max(i - 2, 0):i]), w, root[i])) for i, w in enumerate(text)))


def test_quality_rejects_shouting_and_keeps_held_out_prose(spark):
    rng = random.Random(9)
    prose = lambda: " ".join(rng.choices(["thing", "other", "nation", "there", "inner", "sea"], k=80))
    rows = [(i, prose(), "en") for i in range(200)] + [(i, prose().upper().replace(" ", "!! "), "en")
                                                      for i in range(200, 220)] + [(220, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = quality.judge(frame, spark.range(100).withColumnRenamed("id", "doc_id")).collect()
    kept = {r["doc_id"] for r in got if r["kept"]}
    assert len(got) == 221 and len(kept & set(range(100, 200))) >= 95
    assert not kept & set(range(200, 220))


def test_quality_learns_from_every_trusted_text(spark):
    # Made-up prose; every trusted text has words of its own and is the only one in its language.
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdeé", k=4)) for _ in range(9)) for _ in range(12)]
    rows = [(i, t, f"l{i}") for i, t in enumerate(texts)] + [(20, texts[4][:25] + "zz", "l4"), (21, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in quality.judge(
        frame, spark.range(12).withColumnRenamed("id", "doc_id")).collect()}

    runs = lambda t: [(b"\n" * 4 + t.encode() + b"\n")[i:i + 5] for i in range(len(t.encode()) + 1)]
    counts = [Counter(run for t in texts for run in runs(t))]
    for _ in range(4):
        counts.insert(0, Counter(run[1:] for run in counts[0]))

    def probability(run):
        if not run:
            return 1 / 256
        c = counts[len(run) - 1]
        n = [sum(v == i for v in c.values()) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        cut = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) if n[i - 1] else 0.5 for i in (1, 2, 3)]
        after = [v for k, v in c.items() if k[:-1] == run[:-1]]
        if not after:
            return probability(run[1:])
        less = lambda v: cut[min(v, 3) - 1]
        own = c[run] - less(c[run]) if run in c else 0
        return (own + sum(map(less, after)) * probability(run[1:])) / sum(after)

    for i, text, _ in rows:
        logs = [np.log(probability(run)) for run in runs(text or "")]
        assert got[i]["perplexity"] == pytest.approx(np.exp(-np.mean(logs)))
    assert len({got[i]["threshold"] for i in range(12)}) == 12


def test_quality_works_in_steps_with_small_plans(spark, monkeypatch, capsys):
    steps, saved = [], quality.saved
    monkeypatch.setattr(quality, "saved", lambda df: steps.append(df) or saved(df))
    frame = spark.createDataFrame([(1, "made up", "en"), (2, "other text", None)], "doc_id long, text string, lang string")
    steps.append(quality.judge(frame, frame.select("doc_id")))
    capsys.readouterr()
    for step in steps:
        step.explain()
        # Every model table is joined once, for all models together, and the texts twice at most.
        assert capsys.readouterr().out.count("Join ") <= 2 * quality.ORDER + 2


def test_repeated_starts():
    rng = np.random.default_rng(5)
    for length in (1, 5, 8, 13, 40):
        for letters in (1, 2, 3):
            text = rng.integers(97, 97 + letters, 300).astype(np.uint8)
            text[[40, 41, 170, 299]] = repeats.BREAK
            runs = [text[i:i + length].tobytes() for i in range(300)]
            whole = [len(r) == length and b"\xff" not in r for r in runs]
            seen = Counter(r for r, w in zip(runs, whole) if w)
            assert repeats.repeated_starts(text, length).tolist() == [
                w and seen[r] > 1 for r, w in zip(runs, whole)]


def test_empty_tables(docs):
    none = docs.limit(0)
    for df in (exact_dedup.exact_copies(none), line_dedup.drop_repeated_lines(none),
               jaccard_join.similar_documents(none), repeats.remove_repeats(none),
               suffix_tree_lm.score_documents(none, F.lit(False)),
               quality.judge(none, none.select("doc_id"))):
        assert df.count() == 0


def test_arc_to_warc(spark, tmp_path):
    page = lambda n, body: b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\nX-N: %d\r\n\r\n" % (len(body), n) + body
    body = b"\xff\x00 same payload\r\n\r\n" * 9
    bodies = [(3, body), (1, body), (2, b"short"), (4, b"short"), (5, b"")]
    arcs = []
    for version, more in ((b"1", b""), (b"2", b" 200 - - 0 f.arc")):
        about = version + b" 0 made\nURL and so on\n"
        out = b"filedesc://f.arc 0.0.0.0 2001 text/plain %d\n" % len(about) + about + b"\n"
        for n, b in bodies:
            block = page(n + 10 * (version == b"2"), b)
            out += b"http://a.org/x y 192.0.2.1 20010203040506 text/html%s %d\n%s\n" % (more, len(block), block)
        arcs.append((f"v{version}", out))
    number = F.regexp_extract(F.col("head").cast("string"), r"X-N: (\d+)", 1).cast("int").alias("n")
    records = archives.convert_arc(spark.createDataFrame(arcs, "path string, content binary")).select("*", number.alias("order"))
    archives.write_warc(records, archives.revisits(records.where("warc_type = 'response'"), "order"),
                        str(tmp_path / "w"))
    back = archives.read_warc(spark, str(tmp_path / "w")).where("warc_type != 'warcinfo'").select("*", number).collect()
    assert {(r["n"], r["warc_type"], r["payload_bytes"], r["payload_digest"]) for r in back} == {
        (n + k, "response" if n + k == 1 or len(b) < 100 else "revisit", len(b), sha(b))
        for n, b in bodies for k in (0, 10)}
    assert {r["warc_date"] for r in back} == {"2001-02-03T04:05:06Z"} and back[0]["url"] == "http://a.org/x y"


def test_url_lists(spark):
    entries = spark.createDataFrame(
        [("Bad.org", "2021-01-10", "add"), ("bad.org", "2021-02-01", "remove"),
         ("x.bad.org", "2021-01-20", "add"), (None, "2021-01-01", "add")],
        "host string, listed_at string, action string").withColumn("listed_at", F.to_timestamp("listed_at"))
    rows = [(1, "http://a.x.bad.org/p", "2021-01-15", "bad.org"), (2, "https://u@A.X.bad.org:80", "2021-01-25", "x.bad.org"),
            (3, "http://bad.org/", "2021-02-01", None), (4, "http://notbad.org/", "2021-01-15", None),
            (5, None, "2021-01-15", None), (6, "http://bad.org/", None, None)]
    captures = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, fetched_at string")
    got = url_lists.judge_captures(captures.withColumn("fetched_at", F.to_timestamp("fetched_at")), entries)
    assert {r["page_id"]: (r["listed_domain"], r["blocked"]) for r in got.collect()} == {
        r[0]: (r[3], r[3] is not None) for r in rows}
