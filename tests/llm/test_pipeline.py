"""Each stage of the corpus pipeline on small made-up documents, and all stages together."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from pitchtrace.llm.tokens import tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ein ber".split(), None: "zzy qwp vvk xj".split()}


def _text(pick: random.Random, lang: str | None, words: int) -> str:
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def _table(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], SCHEMA)


def _ids(df) -> list[int]:
    return sorted(r["doc_id"] for r in df.collect())


def test_language_stage(spark):
    pick = random.Random(1)
    known = [(i, _text(pick, lang, 60), lang, "s") for i, lang in enumerate(["aa", "bb"] * 40)]
    clean = [(100, "OK", None, "s"), (101, "SELECT a, b FROM t WHERE c = 3", None, "s"), (102, _text(pick, "aa", 2), None, "s")]
    rejected = [(200, _text(pick, None, 100), None, "s"), (201, None, None, "s"), (202, "½ 12 !", "aa", "s"), (203, "", None, "s")]
    found = corpus_pipeline.known_language(spark, _table(spark, known + clean + rejected), "")
    assert _ids(found) == [*range(80), 100, 101, 102] and found.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_language_stage_without_labels_keeps_all(spark):
    rows = [(1, "some text", None, "s"), (2, None, None, None), (3, "1", None, "s")]
    assert _ids(corpus_pipeline.known_language(spark, _table(spark, rows), "")) == [1, 2, 3]


def test_copies_go(spark):
    pick = random.Random(2)
    long = _text(pick, "aa", 400)
    rows = [(1, "A copy", "x", "s"), (2, "a COPY", "x", "t"), (3, None, "x", "s"), (4, "", "x", "s"), (5, long, "x", "s"), (6, long + " end", "x", "s"),
            (7, _text(pick, "bb", 400), "x", None), (7, "other text", "x", None), (9, "other text", "x", None), (9, "other text", "x", None)]
    once = corpus_pipeline.without_exact_copies(spark, _table(spark, rows), "")
    assert Counter(_ids(once)) == Counter([2, 4, 5, 6, 7, 9])
    assert _ids(corpus_pipeline.without_near_copies(spark, once, "")) == [2, 4, 5, 7, 9]
    for stage in (corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies):
        assert stage(spark, _table(spark, rows).limit(0), "").count() == 0


def test_mix_takes_whole_documents(spark):
    pick = random.Random(3)
    rows = [(i, _text(pick, "aa", 20), "x", f"s{i % 3}") for i in range(300)] + [(900, None, None, None), (901, "", "x", "s1")]
    found = Counter(_ids(corpus_pipeline.mixed_sources(spark, _table(spark, rows), "")))
    assert set(found) <= {*range(300), 900, 901} and max(found.values()) <= 2
    assert abs(sum(found.values()) - 450) <= 9


def test_all_stages(spark, tmp_path):
    """Every kept document is packed whole, as often as the mix takes it, and copies and unknown languages aren't."""
    pick = random.Random(4)
    rows = [(i, _text(pick, lang, 150), lang, f"s{i % 2}") for i, lang in enumerate(["aa", "bb"] * 50)]
    rows += [(500, rows[0][1], "aa", "s0"), (501, _text(pick, None, 200), None, "s1"), (502, None, None, None)]
    _table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer, texts = Tokenizer.from_str(tokenizer_json("word_bpe_49k.json")), {i: t for i, t, _, _ in rows}
    assert {0, 501, 502}.isdisjoint(r["doc_id"] for r in pieces)
    taken = Counter()
    for doc_id in {r["doc_id"] for r in pieces}:
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, corpus_pipeline.END_ID]
        own = [r for r in pieces if r["doc_id"] == doc_id]
        assert all(np.frombuffer(r["ids"], "<u4").tolist() == ids[r["start"]:r["start"] + r["length"]] for r in own)
        taken[doc_id], rest = divmod(sum(r["length"] for r in own), len(ids))
        assert rest == 0 and taken[doc_id] in (1, 2)
    assert abs(sum(taken.values()) - 150) <= 5
