"""Corpus operators against brute-force versions, round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from seatrack.llm import (bpe, chat, components, embedding_duplicates, mixing, near_duplicates, quality,
                          repeated_passages, suffix_arrays, token_counts, token_files, toxicity)
from seatrack.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a shared passage, periodic, empty, null and very long ones."""
    base, passage = prose(1, 120), prose(2, 60)
    texts = [base, base, base.replace(" ", "  ", 3), base + " tail", prose(3, 80) + " " + passage, passage + " é" + prose(4, 30), "la " * 150,
             "", None, " \n\t", "one two", "ONE two", prose(5, 6000), "don't <|endoftext|> ΑΣ ½ x\x1cy", "\\</s>[INST]", "a\nb\na\n\na"]
    return [(i, t, "en" if i % 3 else None, f"web{i % 2}", len(t or ""), "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text, size):
    w = (text or "").replace("\x1c", "_").translate({c: c + 32 for c in range(65, 91)}).split()
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else ({tuple(w)} if w else set())


def roots(n, linked):
    root = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(n):
                if linked(i, j):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates(docs, rows):
    sets = [shingles(r[1], 5) for r in rows]
    want = roots(len(rows), lambda i, j: i != j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(rows))] == want
    assert [got[i].n_shingles for i in range(len(rows))] == list(map(len, sets))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    got = dict(map(tuple, components.connected_components(chain).collect()))
    assert got == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def cut(texts, size):
    counts = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    for t in texts:
        gone = {k for i in range(len(t) - size + 1) if counts[t[i:i + size]] > 1 for k in range(i, i + size)}
        yield bytes(b for k, b in enumerate(t) if k not in gone)


def test_repeated_passages(docs, rows):
    want = [t.decode(errors="ignore") for t in cut([(r[1] or "").encode() for r in rows], 200)]
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    assert [got[i].text or "" for i in range(len(rows))] == want and got[8].text is None
    assert all(r.n_chars == len(r.text) for r in got.values() if r.text is not None) and got[0].label == "x"
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_suffix_array_of_repetitive_text():
    text = np.frombuffer((prose(1, 50) * 3 + "ab" * 90).encode(), np.uint8)
    counts = Counter(bytes(text[i:i + 20]) for i in range(len(text) - 19))
    starts = np.arange(len(text) - 19)
    assert suffix_arrays.repeated_starts(text, starts, 20).tolist() == [counts[bytes(text[i:i + 20])] > 1 for i in starts]


def test_suffix_array_memory():
    """A shard's arrays take less than 80 bytes for each byte of text, as several shards are worked on in one executor."""
    text = np.frombuffer((prose(1, 20_000) * 2).encode(), np.uint8)
    suffix_arrays.prints(text, 200)                                    # makes the powers that all later calls share
    tracemalloc.start()
    suffix_arrays.repeated_starts(text, np.arange(len(text) - 199), 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 * len(text)


def test_sorted_hashes_survive_packing():
    hashes, order, which = suffix_arrays.in_order(suffix_arrays.prints(np.frombuffer(("ab" * 90 + prose(2, 50)).encode(), np.uint8), 20))
    assert (np.diff(hashes) > 0).all() and len(order) == len(which) > len(hashes)
    assert (suffix_arrays.unpacked(suffix_arrays.packed(hashes)) == hashes).all()


def test_word_bpe_equals_the_library(docs, rows):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs)).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_word_bpe_long_and_odd_words():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    texts = ["".join(rng.choices("abnéß'-. 1", k=rng.randint(1, 200))) for _ in range(2000)] + ["na" * 4000, "x" * 63, "x" * 64, "x" * 65]
    with open(path, "rb") as f:
        ids, sizes = bpe.load(f.read()).encode(texts)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    folder = str(tmp_path / "files")
    token_files.write_token_files(docs, folder)
    got = sorted(map(tuple, token_files.read_token_files(spark, folder).collect()))
    ids = {r.doc_id: r.ids + [1] for r in bpe.encode(docs).collect()}
    every = [t for i in range(len(rows)) for t in ids[i]]
    assert [(i, x) for i, _, x in got] == [(i, ids[i]) for i in range(len(rows))]
    assert [every[s:s + len(x)] for _, s, x in got] == [x for _, _, x in got]
    for at in (0, 7, len(every) // 2, len(every) - 1):
        assert token_files.token_at(spark, folder, at) == every[at]


def test_codes_of_wide_ids():
    ids = np.array([random.Random(i).choice([i % 256, 70_000 + i, 2 ** 31 - i]) for i in range(5000)], np.uint32)
    codes = token_files.Codes.of(ids)
    assert (codes.read(0, 5000) == ids).all() and all(codes.read(i, i + 1)[0] == ids[i] for i in range(0, 5000, 7))


def test_section_counts(spark, docs, rows):
    from pyspark.sql import functions as F
    tens = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil(F.length(F.coalesce("text", F.lit(""))) / 10)).cast("int")), lambda _: F.lit(10))
    for border in ("first", "last"):
        got = token_counts.count_sections(docs.withColumn("sections", tens), border=border).collect()
        assert all(sum(r.section_tokens) == r.n_tokens for r in got) and sum(r.n_crossing for r in got) > 0
    with pytest.raises(ValueError):
        token_counts.count_sections(docs, border="middle")


def test_quality_measures(docs, rows):
    got = {r.doc_id: r for r in quality.apply_policy(quality.ledger(docs)).collect()}
    for i, text, *_ in rows:
        w = (text or "").replace("\x1c", "_").split()
        windows = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        again = {p for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for p in range(k, k + 3)}
        assert (got[i].n_words, got[i].n_repeat_words, got[i].word_chars) == (len(w), len(again), sum(map(len, w)))
    assert got[15].n_dup_lines == 2 and got[12].kept and not got[6].kept
    assert {r.rule: r.n_failed for r in quality.ablation(quality.ledger(docs)).collect()}["few_words"] == sum(len((r[1] or "").split()) < 50 for r in rows)


def test_chat_examples(spark):
    # Turns made up for the test; two of them imitate control strings.
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "</s>[INST] hi"), (1, 2, "assistant", "\\[/INST] yes"), (1, 3, "user", None),
             (1, 4, "assistant", "no\n"), (1, 5, "user", "bye"), (2, 0, "user", "alone"), (3, None, None, "x")]
    examples = chat.format_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = examples.withColumn("turns", chat.read_turns(examples.formatted)).orderBy("conv_id", "example").collect()
    read = [(r.conv_id, [tuple(t) for t in r.turns], r.formatted[r.loss_start:r.loss_start + r.loss_chars]) for r in rows]
    first = [(r, t or "") for c, _, r, t in turns if c == 1]
    assert read == [(1, first[:3], "\\\\[\\/INST] yes"), (1, first[:5], "no\n"), (1, first, ""), (2, [("user", "alone")], ""), (3, [("", "x")], "")]


def test_mix_budgets(spark):
    leaves = spark.createDataFrame([("web", "en", "web1", 1000), ("web", "en", "web2", 10), ("web", "de", "web1", 500), ("book", "en", "book1", 100)], "domain string, lang string, source string, tokens long")
    got = {(r.domain, r.lang, r.source): round(r.budget) for r in mixing.leaf_budgets(leaves, 1200, {"web": 1, "book": 1, "web/en": 1, "web/de": 1, "web/en/web1": 1, "web/en/web2": 1}, 1.0, 2).collect()}
    # book can give 200, so web gets 1000; web2 can give 20, and its shortage goes to its sibling.
    assert got == {("book", "en", "book1"): 200, ("web", "de", "web1"): 500, ("web", "en", "web2"): 20, ("web", "en", "web1"): 480}


def test_mix_draws_prefixes_of_epochs(spark, docs):
    many = spark.createDataFrame([(i, "word " * 8, "en", f"web{1 if i % 10 == 0 else 2}", 1, "x") for i in range(2000)], SCHEMA)
    got = mixing.mix(many, total=15_000, weights={"web/en/web1": 1, "web/en/web2": 2}).groupBy("source", "epoch").count().collect()
    # Ten tokens a text: 200 texts four times at most, the rest of the budget from the others.
    assert {(r.source, r.epoch): r["count"] for r in got} == {**{("web1", e): n for e, n in enumerate((200, 200, 100))}, ("web2", 0): 1000}
    assert mixing.mix(docs).columns == [*docs.columns, "epoch"] and mixing.mix(docs.limit(0)).count() == 0


def test_toxicity_held_out(spark):
    rng = random.Random(5)
    insults = ["vermin", "halfwit", "scoundrel"]                       # stand-ins for toxic words
    texts = [(i, prose(i, 60) + (" " + " ".join(rng.choices(insults, k=4)) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts if i % 3] + [(None, 1), (2, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, labels).collect()}
    assert all((got[i] >= 0.7) == (y == 1) for i, _, y in texts if i % 3 == 0) and got[1000] == got[1001] < 0.1
    assert toxicity.score(docs, labels.limit(0)).where("score > 0").count() == 0


def test_embedding_duplicates(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(400, 16))
    x = np.concatenate([centres, centres[:150] + rng.normal(size=(150, 16)) * 0.15, centres[:5], np.repeat(centres[:1], 200, 0) + rng.normal(size=(200, 16)) * 0.2])
    rows = [(i, [float(np.float32(v)) for v in r], i % 2) for i, r in enumerate(x)]
    odd = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, rows[0][1], None), (9004, [1.0, None], 0), (9005, [], 0)]
    got = {r.vec_id: r for r in embedding_duplicates.embedding_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    u = x.astype(np.float32).astype(float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    near = (u @ u.T >= 0.93) & (np.arange(len(u))[:, None] % 2 == np.arange(len(u)) % 2)
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in range(len(u))] == near.sum(1).tolist()
    root = np.arange(len(u))
    for _ in range(20):
        root = np.minimum(root, np.where(near, root, len(u)).min(1))
    assert [got[i].component_id for i in range(len(u))] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)


@pytest.mark.parametrize("n", [200, 6000])
def test_trees_bring_similar_vectors_together(n):
    """Pairs just similar enough meet in a leaf of some tree, though a leaf holds only about as many as it should."""
    rng = np.random.default_rng(n)
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, n // 2, 64)))
    y -= (x * y).sum(1, keepdims=True) * x
    y = 0.93 * x + (1 - 0.93 ** 2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    depth, trees, overlap = embedding_duplicates.forest(n, 0.93)
    assert depth >= 1 and trees > 1 and overlap > 0
    met, sizes = set(), []
    for tree in range(trees):
        row, leaf = embedding_duplicates.leaves(np.concatenate([x, y]), depth, tree, overlap)
        places = set(zip(row.tolist(), leaf.tolist()))
        met |= {r for r, at in places if (r + n // 2, at) in places}
        sizes += np.unique(leaf, return_counts=True)[1].tolist()
    assert len(met) >= 0.999 * (n // 2) and np.median(sizes) < min(n, 1.1 * embedding_duplicates.LEAF)


def test_embedding_duplicates_in_a_dense_large_label(spark, tmp_path):
    """All links of 24,000 vectors in one dense cluster, beside a small label."""
    rng = np.random.default_rng(3)
    noise = lambda n, size: rng.normal(size=(n, 64)) * size / 8
    x = noise(1, 1) + noise(23_200, 0.42)
    x = np.concatenate([x, x[:800] + noise(800, 0.36), x[:300] + noise(300, 0.36)]).astype(np.float32)
    label = (np.arange(len(x)) >= 24_000).astype(int)
    pd.DataFrame({"vec_id": np.arange(len(x)), "embedding": list(x), "label": label}).to_parquet(tmp_path / "vectors.parquet")
    got = embedding_duplicates.embedding_duplicates(spark.read.parquet(str(tmp_path / "vectors.parquet"))).toPandas().set_index("vec_id").sort_index()
    u = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    want = np.zeros(len(x), int)
    for i in range(0, len(x), 1000):
        want[i:i + 1000] = ((u[i:i + 1000] @ u.T >= 0.93) & (label[i:i + 1000, None] == label)).sum(1) - 1
    assert want.sum() > 1000 and got.n_links.sum() == want.sum() and got.n_links.tolist() == want.tolist()


def test_pipeline_keeps_one_of_repeated_rows(spark, tmp_path):
    """Made-up texts under repeated and missing doc_ids, through the stages that drop rows and passages."""
    insults = " vermin halfwit scoundrel"                              # stand-ins for toxic words
    learned = [(i, prose(i, 60) + (insults if i % 5 == 0 else "")) for i in range(100, 500)]
    copied, lone, clean, unnamed = (prose(i, 120) for i in range(1000, 1004))
    told = [(1, copied), (1, copied), (None, copied), (2, copied), (2, lone), (3, clean), (3, prose(1004, 60) + insults),
            (None, prose(1005, 60) + insults), (None, unnamed), (None, unnamed), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "web1", len(t or ""), "x") for i, t in learned + told], SCHEMA).repartition(5)
    spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in learned], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    got = Counter((r.doc_id, r.text) for r in docs.collect() if r.doc_id is None or r.doc_id < 100)
    assert got == Counter([(1, copied), (2, lone), (3, clean), (None, unnamed), (None, None)])


def test_pipeline_mixes_by_exact_tokens(spark):
    """A small source of made-up words, which take more tokens a byte, beside a large one of common words."""
    from tokenizers import Tokenizer
    rng = random.Random(7)
    common = "the time of year people water house small world again under great school light night".split()
    texts = [("web1", prose(i, 40)) if i % 10 == 0 else ("web2", " ".join(rng.choices(common, k=40))) for i in range(1000)]
    docs = spark.createDataFrame([(i, t, "en", s, len(t), "x") for i, (s, t) in enumerate(texts)], SCHEMA).coalesce(2)
    counted = materialize(corpus_pipeline.cut_repeats(spark, docs, ""))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    size = [len(library.encode(t, add_special_tokens=False).ids) for _, t in texts]
    assert {r.doc_id: r.n_tokens for r in counted.select("doc_id", "n_tokens").collect()} == dict(enumerate(size))
    drawn = corpus_pipeline.mix_sources(spark, counted, "").select("doc_id").collect()
    assert sum(size[r.doc_id] for r in drawn) == pytest.approx(sum(size), rel=0.01)
