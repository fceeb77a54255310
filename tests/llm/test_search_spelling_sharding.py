"""Lexical search, spelling variants and shards against brute-force versions, on rows made up here."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from seatrack.llm import lexical_search, sharding, spelling
from seatrack.session import materialize

SCHEMA = "doc_id long, text string, shard int, score string"


def made_up(seed: int, n: int, vocabulary: int = 300) -> str:
    rng = random.Random(seed)
    names = ["".join(random.Random(i).choices("abcdeé", k=3 + i % 6)) for i in range(vocabulary)]
    return " ".join(names[min(int(rng.expovariate(0.02)), vocabulary - 1)] for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of all lengths: copies, ties, odd characters, null and empty ones, one very long."""
    texts = [made_up(i, 5 + i % 70) for i in range(260)] + ["same words here"] * 40
    texts += [None, "", " \n", "ÉCOLE école 12x_y", made_up(7, 30_000), "a" * 70_000, "SAME Words"]
    return [(i, t, i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def terms(text):
    small = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small))


def ranked(rows, text, keep=10):
    counts = {r[0]: terms(r[1]) for r in rows}
    n_docs, total = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for doc_id, c in counts.items():
        m = 10 + 90 * c.total() * n_docs // total if total else 10
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
        out.append((-score, doc_id))
    return [(i + 1, d, -s) for i, (s, d) in enumerate(sorted(out)[:keep]) if s < 0]


@pytest.mark.parametrize("documents,items", [(8192, 256), (50, 2)])
def test_search_finds_the_best_documents(spark, docs, rows, monkeypatch, documents, items):
    monkeypatch.setattr(lexical_search, "DOCUMENTS", documents)
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    monkeypatch.setattr(lexical_search, "ITEMS", items)
    asked = ["same words", made_up(3, 12), made_up(200, 40), None, "", "école Y 12x", "nowhere-found"]
    table = spark.createDataFrame([(f"q{i}", t, 1) for i, t in enumerate(asked)], "item_id string, text string, rank int")
    found = lexical_search.search(docs, table).collect()
    for i, text in enumerate(asked):
        assert sorted((r["rank"], r.doc_id, r.score) for r in found if r.item_id == f"q{i}") == ranked(rows, text)


def test_search_of_nothing(spark, docs):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "same")], "item_id long, text string")
    assert lexical_search.search(none, items).isEmpty()
    assert lexical_search.search(docs, items.limit(0)).isEmpty()


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def test_variants_equal_comparing_all_words(spark):
    """Made-up words: a few stems with letters dropped, doubled or changed, also in very long ones."""
    rng = random.Random(5)
    counts = Counter()
    for stem in ["harbour", "letter", "aaaaa", "étoile", "navigation", "b" * 47, "bcd" * 16, "long" * 30]:
        for _ in range(25):
            w = list(stem)
            for _ in range(rng.randint(0, 2)):
                k = rng.randrange(len(w))
                w[k:k + 1] = rng.choice([[], [w[k], w[k]], [rng.choice("abé")], [w[k], "ÿ"]])
            counts["".join(w)] += rng.randint(1, 9)
        counts[stem] += 60
    counts["pier"], counts["rareword"] = 9, 2
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    form = {}
    for w in n:
        near = sorted((-n[v], v) for v in n if one_edit(w, v))
        form[w] = (len(near), near[0][1] if near and -near[0][0] >= 2 * n[w] else None)

    def root(w):
        return root(form[w][1]) if form[w][1] else w

    given = spark.createDataFrame([(w, "x") for w, c in counts.items() for _ in range(c)] + [(None, "x")], "word string, n string").repartition(3)
    got = {r.word: (r.n, r.n_near, r.form, r.root, r.form_n) for r in spelling.variants(given).collect()}
    assert got == {w: (n[w], form[w][0], form[w][1], root(w), n.get(form[w][1])) for w in n}


def test_variants_of_nothing(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).isEmpty()


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÀB-cd É9x\nDon't"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.words(docs).collect()] == ["Àb", "cd", "É", "x", "don", "t"]


def largest_share(sizes, shards):
    """The smallest capacity with which greedy filling of ``sizes``, in this order, ends within ``shards``."""
    def fits(capacity):
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        return used <= shards
    low, high = max(sizes), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def test_cuts_are_those_of_all_groups(spark):
    """Made-up sizes in ranges that are far from even, so that cuts must be looked for within them."""
    rng = random.Random(3)
    groups = sorted({rng.choice([rng.getrandbits(63), (1 << 50) + rng.getrandbits(40), (3 << 60) + rng.getrandbits(20)]): rng.randint(1, 99) for _ in range(3000)}.items())
    cuts = sharding.cut_places(spark.createDataFrame(groups, "place long, size long"), 7)
    load = Counter()
    for place, size in groups:
        load[sum(place >= c for c in cuts)] += size
    assert len(cuts) == 6 and max(load.values()) == largest_share([s for _, s in groups], 7)


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_shards(spark, docs, rows, shards):
    got = sharding.place_documents(docs.unionByName(docs.where("doc_id < 3")), shards).collect()
    text = {r[0]: r[1] for r in rows}
    assert Counter(r.doc_id for r in got) == Counter([*text, 0, 1, 2])
    assert all(r["size"] == 16 + len((text[r.doc_id] or "").encode()) and r.text_crc32 == zlib.crc32((text[r.doc_id] or "").encode()) for r in got)
    home = {}
    assert all(home.setdefault(text[r.doc_id], r.shard) == r.shard for r in got)
    for k in range(shards):
        assert sorted(r.slot for r in got if r.shard == k) == list(range(sum(r.shard == k for r in got)))
    assert {r.shard for r in got} <= set(range(shards))


def test_large_groups_leave_no_shard_empty(spark):
    """Made-up texts, of which a third are copies of one."""
    docs = spark.createDataFrame([(i, "copy " * 9 if i % 3 else f"text {i}" * 5) for i in range(3000)], "doc_id long, text string")
    load = Counter()
    for r in sharding.place_documents(docs, 8).collect():
        load[r.shard] += r["size"]
    rest = sorted(load.values())[:-1]
    assert len(load) == 8 and rest[-1] <= rest[0] * 1.1


def test_written_shards_hold_all_rows(spark, docs, rows, tmp_path):
    sharding.write_shards(docs, str(tmp_path / "shards"), 5)
    back = spark.read.parquet(str(tmp_path / "shards"))
    placed = {r.doc_id: r.shard for r in sharding.place_documents(docs, 5).collect()}
    assert {(r.doc_id, r.text, r.score, r.shard) for r in back.collect()} == {(i, t, x, placed[i]) for i, t, _, x in rows}


def test_shards_of_nothing(spark):
    assert materialize(sharding.place_documents(spark.createDataFrame([], SCHEMA))).isEmpty()
