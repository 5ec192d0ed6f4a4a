"""Corpus operators against brute force, library results and round trips, odd rows included.

All texts are made up for the tests; the insults stand for toxic text.
"""

import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerforge.llm import byte_pairs, exact, fingerprints, language, line_templates, packing, simhash, substrings, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizers")
SCHEMA = "doc_id long, text string, kept string, fingerprint int, ranges string, rest string"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra", "so", "tu") for b in ("ba", "de", "fi", "go", "hu", "ny")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents():
    shared = prose("shared", 70)
    texts = {i: f"{prose(i, 40)}\n{shared if i % 3 == 0 else prose(-i, 60)} {prose(100 + i, 30)}" for i in range(1, 25)}
    texts |= {30: texts[3], 31: texts[3].replace(" ", "  "), 32: None, 33: "", 34: " \t\n", 35: "one", 36: "A b c", 37: shared}
    texts[38] = texts[4].replace("ka", "kA", 1)
    texts[39] = prose("long", 30_000)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows and columns whose names the operators use themselves; one row is repeated."""
    rows = [(i, text, "x", 1, None, "y") for i, text in documents().items()]
    return spark.createDataFrame([*rows, rows[4], (None, documents()[5], None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def test_exact_duplicates_with_a_tiny_filter_too(docs, empty):
    groups = {}
    for i, text in [*documents().items(), (5, documents()[5]), (None, documents()[5])]:
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append((-len(text or ""), i))
    for bits in (1 << 15, 1 << 20):
        found = exact.exact_duplicates(docs, bits).collect()
        assert len(found) == docs.count()
        for members in groups.values():
            stays = min(m for m in members if m[1] is not None)[1]
            assert all(r.keep_id == stays and r.group_size == len(members) for r in found if r.doc_id in {m[1] for m in members} - {None})
    assert exact.exact_duplicates(empty).count() == 0


def test_fingerprints_are_sums_and_find_the_next_document(spark, docs, empty):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = by_id(fingerprints.fingerprints_with_neighbours(unique, blocks=5))
    texts = {i: t or "" for i, t in documents().items()}
    ids = sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        half = len(texts[i]) // 2
        assert found[i].edited_text == texts[i][: len(texts[i]) - half] + texts[following][:half]
        assert found[i].n_chars == len(texts[i]) and 0 <= found[i].near_edited <= 1
    assert found[3].fingerprint == found[30].fingerprint != found[4].fingerprint
    assert len(fingerprints.fingerprints_with_neighbours(docs, blocks=3).collect()) == docs.count()
    assert fingerprints.fingerprints_with_neighbours(empty).count() == 0
    parts = spark.createDataFrame([("a b\nc d", "c d", "a b", "c d\na b")], "x string, y string, z string, turned string")
    for name in parts.columns:
        parts = fingerprints.with_fingerprint(parts, name, f"{name}_print")
    row = parts.select("x_print", "z_print", "turned_print", fingerprints.add("y_print", "z_print"), fingerprints.subtract("x_print", "y_print")).first()
    assert row[0] == row[2] == row[3] and row[1] == row[4]


def test_fingerprints_of_many_equal_lines_keep_their_lanes_apart(spark):
    rows = [(1, "a\n" * 70_000), (2, "b c")]
    found = by_id(fingerprints.fingerprints_with_neighbours(spark.createDataFrame(rows, "doc_id long, text string"), blocks=1))
    lanes = re.findall("." * 8, found[1].fingerprint[16:])
    assert int(found[1].fingerprint[:16], 16) == 70_000 and {int(x, 16) for x in lanes} == {0, 70_000}
    assert found[1].near_edited > 0.99 and found[1].near_next < 0.5
    full = [5, *[-1] * (fingerprints.HASHES * fingerprints.WORDS)]
    one = [1, *[fingerprints.LANE_BITS] * (fingerprints.HASHES * fingerprints.WORDS)]
    both = spark.createDataFrame([(full, one)], "a array<long>, b array<long>")
    row = both.select(fingerprints.add("a", "b").alias("sum"), "a", "b").select("sum", fingerprints.subtract("sum", "b")).first()
    assert row[0] == [6, *[0] * (len(one) - 1)] and row[1] == full


def test_near_duplicates_match_all_pairs(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    prints = np.array([r.fingerprint for r in found]).view(np.uint64)
    for text in ("One two three FOUR", "a b", "Été x y z"):
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        assert simhash.simhash(text.encode(), 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    labels = np.arange(len(found))
    for _ in found:
        near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
        labels = np.where(near, labels[None], len(found)).min(axis=1)
    for label in set(labels):
        group = [r for r, own in zip(found, labels) if own == label]
        assert {r.component_id for r in group} == {min(r.doc_id for r in group if r.doc_id is not None)}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found})
    assert simhash.near_duplicates(empty).count() == 0


def test_tiles_find_chains_and_large_groups():
    chain = np.array([(1 << 3 * i) - 1 for i in range(20)] + [0xAAAAAAAAAAAAAAAA], np.uint64)
    assert len(set(simhash.close_forest(chain, 3))) == 2
    many = np.array([1 << i % 60 | 1 << i % 59 for i in range(3000)], np.uint64)
    assert len(set(simhash.close_forest(many, 4))) == 1


def test_repeated_passages_match_brute_force(docs, empty):
    words = {i: re.findall("[^ \t-\r]+", t or "") for i, t in documents().items()}
    for window in (50, 8):
        first = {}
        for i in sorted(words):
            for at in range(len(words[i]) - window + 1):
                first.setdefault(tuple(words[i][at : at + window]), i)
        found = by_id(substrings.without_repeated_passages(docs, window))
        removed = 0
        for i, own in words.items():
            keep = np.ones(len(own), bool)
            for at in range(len(own) - window + 1):
                if first[tuple(own[at : at + window])] < i:
                    keep[at : at + window] = False
            assert re.findall("[^ \t-\r]+", found[i].text or "") == [w for w, k in zip(own, keep) if k]
            assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(own), (~keep).sum(), "x")
            removed += (~keep).sum()
        assert removed > 500
    assert found[32].text is None
    assert substrings.without_repeated_passages(empty).count() == 0


def test_recurring_lines_go_and_copied_texts_stay(spark, empty):
    rows = [(i, f"{prose(i, 60)}\nPosted on 12/{i} by the web team of our site\n{prose(-i, 50)}") for i in range(40)]
    copy = "\n".join(prose(f"copy{i}", 40) for i in range(4))
    rows += [(100 + i, copy) for i in range(40)] + [(200, None), (201, ""), (202, "\n\n")]
    found = by_id(line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=20))
    for i, text in rows[:40]:
        assert found[i].text.split("\n") == text.split("\n")[::2] and found[i].n_dropped == 1
    assert all(found[i].text == text and found[i].n_dropped == 0 for i, text in rows[40:])
    assert line_templates.without_recurring_lines(empty).count() == 0


def test_boilerplate_goes_and_short_common_sentences_stay_at_every_size(spark):
    for size in (600, 5000, 20_000):
        end = lambda i: "Copyright held by nobody." if i < 30 else "Ka." if i % 100 == 1 else prose(-i, 3)
        rows = [(i, f"{prose(i, 30)}\n{end(i)}\n{prose(i + 0.5, 1 + i % 3)}".replace("kaba", "ka")) for i in range(size)]
        found = by_id(line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
        assert all(("Copyright" in text) == (found[i].text != text) for i, text in rows)


def test_planted_lines_with_fields_anywhere_are_caught(spark):
    name = lambda i: prose(f"name{i}", 1) + prose(f"surname{i}", 1)
    planted = [
        lambda i: f"Posted by {name(i)} in the sport section of our paper",
        lambda i: f"{name(i)} wrote this column for readers at home",
        lambda i: f"Read {i} comments or share this page with friends",
        lambda i: f"Our office in the town of {name(i)} is open today",
    ]
    line = lambda i: planted[i % 4](i) if i % 5 else prose(f"own{i}", 9)
    rows = [(i, f"{prose(i, 40)}\n{line(i)}\n{prose(-i, 40)}", "a", 1) for i in range(1, 401)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, template string, line int")
    found = line_templates.without_recurring_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"] and found.count() == len(rows) + 1
    found = by_id(found)
    caught = [found[i].text == text.replace(f"{line(i)}\n", "") for i, text, *_ in rows if i % 5]
    assert sum(caught) >= 0.9 * len(caught)
    assert all(found[i].text == text for i, text, *_ in rows if i % 5 == 0)


def test_long_boilerplate_does_not_make_documents_alike(spark):
    for seed in range(4):
        shared = [prose(f"header{seed}", 80), prose(f"footer{seed}", 80)]
        rows = [(i, "\n".join([shared[0], prose(1000 * seed + i, 20), shared[1]])) for i in range(60)]
        found = by_id(line_templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
        assert all(found[i].text == text.split("\n")[1] for i, text in rows)


def test_languages_of_held_out_texts(spark, docs, empty):
    stems = {"aa": ["zor", "kel", "vim"], "bb": ["étu", "oui", "ère"], "cc": ["sch", "ung", "ein"]}
    made = lambda lang, seed: " ".join("".join(random.Random(f"{seed}{i}").choices(stems[lang], k=3)) for i in range(30))
    filters = language.learn(spark.createDataFrame([(made(lang, i), lang) for lang in stems for i in range(60)], "text string, lang string"))
    rows = [(i, made(lang, 1000 + i), lang) for i, lang in enumerate([*stems] * 10)]
    found = language.with_language(spark.createDataFrame(rows, "doc_id long, text string, score string"), filters).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] and 0 < r.score <= 1 for r in found)
    assert [filters.best(x) for x in (None, "", "12 %&", "²")] == [("und", 0.0)] * 4
    assert language.with_language(docs, language.learn(empty.selectExpr("text", "kept as lang"))).where("lang_pred = 'und'").count() == docs.count()


def test_texts_of_unlearned_scripts_go_and_unlabelled_texts_stay(spark):
    rows = [(i, prose(i, 40), "aa") for i in range(50)] + [(50, "Просто текст о погоде", None), (51, "12 %&", None), (52, None, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ids = lambda df: sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, df, "").collect())
    assert ids(docs) == [*range(50)]
    assert ids(docs.withColumn("lang", F.lit(None).cast("string"))) == [*range(51)]


def test_toxic_passages_are_found_in_held_out_texts(spark, docs):
    insults = ["blockhead", "nitwit", "dunce"]
    toxic = lambda seed: f"{prose(seed, 30)} {' '.join(random.Random(seed).choices(insults, k=3))} {prose(-seed, 30)}"
    rows = [(toxic(i) if i % 4 == 0 else prose(i, 60), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.learn(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    tests = [(i, toxic(i) if i % 2 else prose(i, 60)) for i in range(1000, 1060)] + [(1, None), (2, "")]
    for r in toxicity.toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect():
        assert r.predicted == (r.doc_id > 999 and r.doc_id % 2)
        assert not r.predicted or any(p.first <= 30 < p.first + p.n_words for p in r.passages)
    assert model == toxicity.learn(spark.createDataFrame(rows[::-1], "text string, toxic int"))
    untrained = toxicity.toxicity(docs, toxicity.learn(spark.createDataFrame([], "text string, toxic int")))
    assert untrained.where("predicted = 0").count() == docs.count()


def test_segments_match_all_ranges():
    for seed in range(50):
        rng = random.Random(seed)
        hits = [(at, rng.uniform(0.1, 1.5)) for at in range(40) if rng.random() < 0.3]
        values = np.full(40, -toxicity.COST)
        for at, weight in hits:
            values[at] = weight
        best = max((values[a:b].sum() for a in range(40) for b in range(a + 1, 41)), default=0)
        found = toxicity.segments(hits)
        assert not hits or max(score for *_, score in found) == pytest.approx(best)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


@needs_tokenizers
def test_transducer_encodes_like_the_library_and_decodes_back(docs):
    ranks = byte_pairs.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    transducer, rng = byte_pairs.Transducer(ranks), random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(["a", "e", "th", "in", " ", "  ", "é", "日", "==", "\n", "23", "\U0001f600", "'s", "the"], k=20))
        assert transducer.encode(text).tolist() == library.encode_ordinary(text)
    found = by_id(byte_pairs.with_text(byte_pairs.with_token_ids(docs, ranks), ranks))
    for i, text in documents().items():
        assert found[i].ids == library.encode_ordinary(text or "") and found[i].text == (text or "")
    assert byte_pairs.decoded(np.array([0, 1]), [b"\xe2\x82", b"\xac"]) == "€"


@needs_tokenizers
def test_long_runs_of_white_space_are_encoded_like_the_library():
    ranks = byte_pairs.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    special = {"<|endoftext|>": 50256}
    own = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens=special)
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    for text in (" " * 2_000_000 + "x", "\n" * 2_000_000, "a" * 2_000_000, f"a<|endoftext|>{' ' * 150_000}b"):
        assert packing.encoded(own, text, special) == library.encode(text, add_special_tokens=False).ids


@needs_tokenizers
def test_packed_sequences_hold_every_token_once(docs, empty):
    ranks = byte_pairs.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    special = {"<|endoftext|>": 50256}
    marked = docs.sparkSession.createDataFrame([(99, "a<|endoftext|>b")], "doc_id long, text string")
    rows = packing.packed_documents(docs.select("doc_id", "text").union(marked), ranks, special, capacity=256).collect()
    for i, text in {**documents(), 99: "a<|endoftext|>b"}.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = {r.piece: r for r in rows if r.doc_id == i}
        assert sum(r.length for r in own.values()) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own.values())
        assert all(r.length == 256 for r in own.values() if r.piece)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256 and len(sequences) <= -(-sum(sequences.values()) // 256) + 2
    assert packing.packed_documents(empty, ranks, special).count() == 0


def test_lower_bounds_hold():
    for seed in range(200):
        rng = np.random.default_rng(seed)
        lengths = rng.integers(1, 60, 30) if seed % 2 else rng.choice([17, 26, 34, 51], 30)
        _, _, filled = packing.best_fit(lengths, 100)
        assert -(-lengths.sum() // 100) <= packing.least_sequences(lengths, 100) <= len(filled) and filled.max() <= 100
    assert packing.least_sequences(np.array([51] * 9), 100) == 9 and packing.least_sequences(np.array([34] * 9), 100) == 5
