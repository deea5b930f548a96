"""The text operators against brute force, exact round trips and held-out texts, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pitchtrace.llm import (exact_dedup, language, mixing, packing, range_coder, sharding, simhash, syncmers, token_counts,
                            token_files, warc)
from pitchtrace.llm.common import new_folder, running_total
from pitchtrace.llm.components import components
from pitchtrace.llm.tokens import WordEncoder, tokenizer_json
from pitchtrace.llm.word_tokens import LetterEncoder

SCHEMA = "doc_id long, text string, lang string, source string, kept string, row string"
WORDS = "alpha beta gamma delta omega river stone light Über naïve 42 x y".split()


def _texts() -> list[str | None]:
    """Made-up texts: plain ones, copies, near copies, empty, null, blanks, one word, very long ones."""
    pick = random.Random(5)
    plain = [" ".join(pick.choices(WORDS, k=n)) + "." for n in (5, 9, 30, 200, 60)]
    long = " ".join(pick.choices(WORDS, k=20_000))
    return [*plain, plain[2].upper().replace("Ü", "ü").replace("Ï", "ï"), plain[3], plain[3] + " end", None, "", "", " \t\n", "one",
            "  two  \n\n words\t", "é" * 3000, long, long + "!", "日本語 テキスト", "<|endoftext|> a b", "a\0b c"]


@pytest.fixture(scope="module")
def docs(spark):
    """Some ids and sources are null, one row is repeated, and two columns have names that results also use."""
    rows = [(i if i != 4 else None, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "k", "r")
            for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA).repartition(3)


def _lower(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_duplicates(docs):
    found = exact_dedup.exact_duplicates(docs).collect()
    groups = defaultdict(list)
    for r in docs.collect():
        groups[hashlib.sha256(_lower(r["text"]).encode()).hexdigest()].append(r["doc_id"])
    assert Counter(r["text_sha256"] for r in found) == {k: len(v) for k, v in groups.items()}
    assert Counter(r["text_sha256"] for r in found if r["kept"]) == dict.fromkeys(groups, 1)
    for r in found:
        same = groups[r["text_sha256"]]
        assert r["keep_id"] == max((i for i in same if i is not None), default=None)
        assert r["group_size"] == len(same) and (not r["kept"] or r["doc_id"] == r["keep_id"])
        assert r["row"] == "r"


def test_chunks_are_the_whole_text(spark):
    for text in ("", "a" * 20_000, "Some words. " * 900, "\n" * 3000):
        parts = spark.createDataFrame([(text,)], "t string").select(exact_dedup.chunks(F.col("t"))).first()[0]
        assert "".join(parts) == text and all(len(p) <= 8192 for p in parts)


def _simhash(text: str | None) -> int:
    words = _lower(text).encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    rows = docs.collect()
    prints = [_simhash(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None)
             for g in group}
    want = Counter((r["doc_id"], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in found) == want


@pytest.mark.parametrize("tile_rows", [4096, 7])
def test_close_links_connect_what_brute_force_does(spark, tile_rows):
    pick = random.Random(3)
    flip = lambda x, n: x ^ sum(1 << b for b in pick.sample(range(64), n))
    centres = [pick.getrandbits(64) for _ in range(6)]
    prints = sorted({flip(c, pick.randrange(7)) for c in centres for _ in range(25)} | {0, 1, (1 << 64) - 1})
    links = {i: {j for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 4} for i in range(len(prints))}
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {r["node"]: r["component"] for r in components(simhash.close_links(table, 4, tile_rows)).collect()}
    for i in range(len(prints)):
        seen, todo = {i}, [i]
        while todo:
            todo += [j for j in links[todo.pop()] if j not in seen and not seen.add(j)]
        assert found.get(signed[i], signed[i]) == min(signed[j] for j in seen)


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in components(chain).collect()} == {0}
    assert components(chain.limit(0)).count() == 0


def test_language_of_held_out_texts(spark):
    """The two languages are made up: different syllables, the same length of words."""
    pick = random.Random(1)
    make = lambda parts, n: " ".join("".join(pick.choices(parts, k=3)) for _ in range(n))
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ei", "der"]}
    rows = [(i, make(parts[lang], 40), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    model = language.train(spark.createDataFrame([*rows, (99, None, "aa"), (100, "ka", None)], "doc_id long, text string, lang string"))
    for lang in parts:
        assert all(language.infer(model, make(parts[lang], n))[0] == lang for n in (3, 30, 30_000))
    main, share, shares = language.infer(model, make(parts["aa"], 70) + " " + make(parts["bb"], 30))
    assert set(shares) == {"aa", "bb"} and main == "aa" and 0.5 < share < 0.9
    assert [language.infer(model, t)[0] for t in (None, "", "12 !")] == ["und"] * 3
    empty = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language.infer(empty, "ka lo")[0] == "und"


def test_documents_in_several_known_languages_stay(spark):
    """Made-up languages: three with labelled texts and one without."""
    pick = random.Random(6)
    parts = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ein ber".split(), "cc": "oux eau ille ant".split(), None: "zzy qwp vvk xj".split()}
    make = lambda lang, n: " ".join("".join(pick.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, make(lang, 60), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    mixed = " ".join([make("aa", 40), make("bb", 35), make("cc", 25)])
    more = [(200, mixed, None), (201, make(None, 100), None), (202, None, None), (203, "12 !", None), (204, make("bb", 3), None)]
    table = spark.createDataFrame([*rows, *more], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, table, "").collect()}
    assert kept == {*range(120), 200, 204}


def test_archives_round_trip(spark, tmp_path):
    same, short = "<p>" + "x" * 200, "<p>short"
    rows = [(1, "http://a/ b\r\nX: y", same), (2, None, same), (3, "u", short), (4, "u", short), (5, "u", None), (None, "u", same),
            (6, "ü", "é" * 90_000)]
    folder = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder)
    found = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    for page_id, _, html in rows:
        data, r = (html or "").encode(), found[page_id]
        revisit = html == same and page_id != 1
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else data)


def test_damaged_records_are_refused():
    good = warc.record(1, "u", b"abc", hashlib.sha256(b"abc").hexdigest(), None, "1970-01-01T00:00:00Z")
    assert warc.parse_record(good)[0] == 1
    for bad in (good[:-5], good.replace(b"abc", b"abd"), good.replace(b"WARC/1.1", b"WURC/1.1"), good + b"x"):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    with pytest.raises(ValueError):
        list(warc._records(b"no archive at all", "file"))


def test_mix_follows_targets(spark):
    rows = [(i, "w " * (i % 50), ["a", "b", "c", None][i * i % 4 if i % 3 else 0], "x") for i in range(4000)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, size string")).collect()
    assert sorted(r["doc_id"] for r in mix) == list(range(4000))
    taken, target, sizes = Counter(), {}, Counter()
    for r in mix:
        assert r["taken"] <= 2 * r["size"] and r["size"] == r["doc_id"] % 50
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, words in target.items():
        assert words <= 2 * sizes[source] + 1e-6 and abs(taken[source] - words) <= 100


def test_targets_spill_over_by_weight(spark):
    table = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(table, (3, 1, 2)).collect()}
    assert found == pytest.approx({"a": 20, "b": (3015 - 20) / 3, None: (3015 - 20) / 3 * 2})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_gives_the_ids_of_whole_texts(name):
    definition = tokenizer_json(name)
    whole, encoder = Tokenizer.from_str(definition), WordEncoder(definition, max_pieces=20)
    texts = [*_texts(), "it's 'll  ok\n\n\nfoo ", "a\x1cb \x1d c", "x \xa0y  ", "\n", "<|endoftext|>", "a \r\n b"]
    for batch in (texts, texts[::-1]):
        ids, sizes = encoder.encode(batch)
        want = [whole.encode(t or "", add_special_tokens=False).ids for t in batch]
        assert sizes.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])
        assert encoder.count(batch).tolist() == sizes.tolist()


@pytest.mark.parametrize("word", ["İstanbul", "DİYARBAKIR.", "\u0958\u0932\u092e", "\u09ac\u09dc", "\u09a8\u09df\u09a8,"])
def test_letters_that_become_several_leave_other_words_intact(word):
    """Turkish, Hindi and Bengali words whose letters the tokenizer takes apart."""
    definition = tokenizer_json("word_bpe_49k.json")
    texts = [f"in {word} morning light", "the morning river is extraordinarily light."]
    want = [Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids for t in texts]
    ids, sizes = WordEncoder(definition).encode(texts)
    assert sizes.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


@pytest.mark.parametrize("max_words", [8, 10_000])
def test_letter_encoder_gives_the_ids_of_whole_texts(max_words):
    """Signs, marks, capitals of several scripts, special tokens and odd blanks; a small cache forgets between batches."""
    definition = tokenizer_json("word_bpe_49k.json")
    whole, encoder = Tokenizer.from_str(definition), LetterEncoder(Tokenizer.from_str(definition), max_words)
    texts = [*_texts(), "it's IT'S 'S 'll  ok, ok. OK?! a.b;c :x: ,", "<|ENDOFTEXT|> a<|endoftext|>B", "\x1c a\x85b\u3000c x\xa0y", "ΣΑΣ ΌΣΟΣ, Москва. ŉ ǅ ﬁ",
             "H\u0331 h\u0331 E\u0301 e\u0301,", "İstanbul DİYARBAKIR. ß ẞ", "\u0958\u0932\u092e \u09ac\u09dc \u09a8\u09df\u09a8,", "12,5 ½ x2 2x é: ―é"]
    for batch in (texts, texts[::-1], texts[:9]):
        ids, sizes = encoder.encode(batch)
        want = [whole.encode(t or "", add_special_tokens=False).ids for t in batch]
        assert sizes.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_packing_uses_every_token_once(docs):
    definition = tokenizer_json("word_bpe_49k.json")
    whole = Tokenizer.from_str(definition)
    want = Counter((r["doc_id"], tuple(whole.encode(r["text"] or "", add_special_tokens=False).ids + [2])) for r in docs.collect())
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), definition, 2, window=1000, sequence=256).collect()
    found, rows = defaultdict(dict), defaultdict(list)
    for p in pieces:
        found[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
        rows[p["sequence_id"]].append((p["offset"], p["length"], p["sequence_length"]))
    assert {(d, tuple(sum((parts[s] for s in sorted(parts)), []))) for d, parts in found.items()} == set(want)
    for number, places in rows.items():
        end = 0
        for offset, length, _ in sorted(places):
            assert offset == end
            end += length
        assert end == 256 or number == max(rows)


def test_very_many_sources_are_packed_like_few(spark, monkeypatch):
    rows = [(i, "river stone light " * (i % 40), None if i % 9 == 0 else f"s{i % 7}") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    few = packing.pack(table, tokenizer_json("word_bpe_49k.json"), 2, window=1000, sequence=256).collect()
    monkeypatch.setattr(packing, "MOST_QUEUES", 3)
    assert sorted(packing.pack(table, tokenizer_json("word_bpe_49k.json"), 2, window=1000, sequence=256).collect()) == sorted(few)


def test_windows_hold_sources_in_proportion():
    layout = packing.Layout([70_000, 20_000, 10_000, 3], 1000, 100)
    given = np.array([layout.given(w) for w in range(layout.windows + 1)])
    assert given[-1].tolist() == layout.sizes and given[0].sum() == 0
    assert (abs(given - np.outer(np.arange(layout.windows + 1), layout.sizes) / layout.windows) <= 1).all()


def test_token_counts(docs):
    definition = tokenizer_json("byte_bpe_50k.json")
    whole = Tokenizer.from_str(definition)
    want = Counter((r["doc_id"], len((r["text"] or "").encode()), len(whole.encode(r["text"] or "").ids)) for r in docs.collect())
    found = token_counts.count_tokens(docs, definition).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in found) == want


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 3000])
def test_range_coder_round_trip(count):
    pick = np.random.default_rng(count)
    for ids in (pick.integers(0, 65536, count), pick.zipf(1.3, count) % 65536, np.full(count, 65535), np.arange(count) % 3):
        ids = ids.astype(np.uint32)
        parts = range_coder.shares(ids)
        blocks, checks = range_coder.encode(ids, parts)
        assert range_coder.decode(blocks, checks, count, parts).tolist() == ids.tolist()
        if count > 1:
            with pytest.raises(ValueError):
                range_coder.decode(blocks, [c ^ 1 for c in checks], count, parts)


def test_token_files_round_trip(spark, docs):
    definition, folder = tokenizer_json("byte_bpe_50k.json"), new_folder(spark, "token-files")
    whole = Tokenizer.from_str(definition)
    token_files.write_token_files(docs, folder, definition, 2)
    found = token_files.read_token_files(spark, folder).orderBy("file", "before").collect()
    ids = [r["doc_id"] for r in found]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    want = Counter((r["doc_id"], zlib.crc32(np.array(whole.encode(r["text"] or "").ids + [2], "<u4").tobytes())) for r in docs.collect())
    assert Counter((r["doc_id"], zlib.crc32(r["ids"])) for r in found) == want


@pytest.mark.parametrize("rows,shards", [(1000, 16), (5, 16), (0, 4)])
def test_shards_match_the_mixture(spark, rows, shards):
    table = spark.createDataFrame([(i, None if i % 10 == 0 else f"s{i % 3}", 1) for i in range(rows)],
                                  "doc_id long, source string, slot int")
    found = sharding.interleaved_shards(table, shards).collect()
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        mixture[r["source"]][r["shard"]] += 1
    assert len(found) == rows and all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    assert all(max(c[s] for s in range(shards)) - min(c[s] for s in range(shards)) <= 2 for c in mixture.values())


def test_closed_syncmers_follow_a_passage():
    pick = random.Random(2)
    make = lambda n: " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(n))
    passage, other = make(400), make(400)
    one = syncmers.sketch(passage)
    assert syncmers.likeness(one, syncmers.sketch(passage)) == 1
    assert syncmers.likeness(one, syncmers.sketch(other)) < 0.1
    assert syncmers.likeness(one, syncmers.sketch(other[:1000] + passage)) > 0.4
    assert syncmers.likeness(one, "") == 0 and syncmers.sketch(None) == syncmers.sketch("") == ""
    assert syncmers.sketch("ab") != syncmers.sketch("ba")
    data = np.frombuffer(passage.encode(), np.uint8)
    _, at = syncmers._anchors(data)
    order = [int(x) for x in syncmers._mixed(np.array([int.from_bytes(data[i:i + 8].tobytes(), "little") for i in range(len(data) - 7)], np.uint64))]
    span = syncmers.K - syncmers.INNER
    assert at.tolist() == [i for i in range(len(data) - syncmers.K + 1)
                           if min(order[i:i + span + 1]) in (order[i], order[i + span])]


def test_a_passage_keeps_its_anchors_in_a_long_text():
    pick = random.Random(4)
    make = lambda n: "".join(pick.choices("abcdefghij ", k=n))
    passage = make(1500)
    inside = syncmers.sketch(passage)[20:-20]  # without the anchors at its ends
    one, other = (syncmers.sketch(make(70_000) + passage + make(2_000_000)) for _ in range(2))
    assert inside[10:] in one and inside[10:] in other
    short = [syncmers.sketch(make(n) + passage + make(60_000)) for n in (10, 30_000)]
    assert 0.005 < syncmers.likeness(*short) < 0.02


def test_short_texts_have_anchors_of_their_own():
    pick = random.Random(3)
    for size in [*range(1, 60)] * 5:
        one, other = ("".join(pick.choices("abcdefghij ", k=size)) for _ in range(2))
        prints = {syncmers.sketch(t) for t in (one, one + "\0", one + "k", "k" + one)}
        assert len(prints) == 4 and "" not in prints
        if size > 16:
            assert syncmers.likeness(syncmers.sketch(one), syncmers.sketch(other)) == 0
            assert syncmers.likeness(syncmers.sketch(one), syncmers.sketch(one[:16] + other)) > 0


def test_running_total(spark):
    table = spark.createDataFrame([(i * 37 % 100, i) for i in range(100)], "k long, n long")
    found = sorted((r["k"], r["n"], r["t"]) for r in running_total(table, ["k"], F.col("n"), "t").collect())
    total = 0
    for _, n, before in found:
        assert before == total
        total += n
