"""The whole corpus pipeline in one run, on rows made up here."""

from __future__ import annotations

import os
import random

import corpus_pipeline

CLASHING = "score double, evidence string, row int, ids string, word string, mask int, epoch int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n))


def test_all_stages_with_columns_that_operators_use_themselves(spark, tmp_path):
    """Made-up texts: toxic ones (by stand-in words), copies, near copies and a passage that two documents share."""
    from tokenizers import Tokenizer
    insults, passage = " vermin halfwit scoundrel", prose(9000, 60)
    texts = {i: prose(i, 60) + (insults if i % 5 == 0 else "") for i in range(400)}
    texts |= {1000: prose(1, 60), 1001: prose(2, 60) + " end", 1002: f"{prose(5002, 50)} {passage}", 1003: f"{passage} {prose(5003, 50)}", 1004: None, 1005: ""}
    extra = (0.5, "e", 7, "i", "w", 3, 9)
    schema = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"
    spark.createDataFrame([(i, t, "en", "web1", len(t or ""), *extra) for i, t in texts.items()], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {i for i in texts if i >= 1002 or (i < 1000 and i % 5)}
    assert all((r.score, r.evidence, r.row, r.word, r["mask"], r.epoch) == (0.5, "e", 7, "w", 3, 9) for r in got.values())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(r.ids == library.encode(texts[i] or "", add_special_tokens=False).ids for i, r in got.items() if i < 1000)
    assert 0 < len(got[1002].ids) < len(library.encode(texts[1002]).ids)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
