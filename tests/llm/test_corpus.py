"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for these tests.
"""

import hashlib
import math
import random
from array import array
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundscreen.llm import (
    byte_bpe, components, exact_dedup, fertility, language_id, ngram_model, packing, quality_classifier, simhash, token_files, toxicity,
)
from fundscreen.llm.logistic import SparseRows, fit, sigmoid
from fundscreen.llm.tokens import SPLIT_PATTERN, encoder, tokenizer_file

SCHEMA = "doc_id long, text string, row string, bits long, hash string, lang string"
ODD_TEXTS = [
    None, "", " ", "a", "A  b\n\nc ", "don't we're 12ab3", "\tx\x1cy\r\n", "漢字 テスト　z", "İstanbul ΣΑΣ ﬁ é", "<|endoftext|> x",
    "the same words again and again " * 3000, "x" * 5000, "tie", "tie", "tie", "!!! %%% ***",
]


letters = random.Random(4)
VOCABULARY = ["".join(letters.choices("aeinorst", k=letters.randint(1, 7))) for _ in range(200)]


def texts(n=60, seed=3):
    draw = random.Random(seed)
    return [" ".join(draw.choices(VOCABULARY, k=draw.randint(1, 400))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Odd texts, a NULL id, a repeated row and columns named like working columns."""
    plain = texts()
    found = list(enumerate(ODD_TEXTS + plain + plain[:5] + [t + " more" for t in plain[5:10]]))
    return [*found, (None, "no id"), found[3], found[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "r", 1, "h", None) for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_memoised_ids_equal_the_library(name):
    path = tokenizer_file(name)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    draw = random.Random(1)
    mixed = ["".join(draw.choices("aA é\n'ts  \t.,%12 ́ßΣσ漢\x1f\x85\0", k=12)) for _ in range(3000)]
    for text in [t or "" for t in ODD_TEXTS] + mixed + texts(5):
        assert encoder(path).encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes(), repr(text[:60])


def test_byte_pairs_equal_the_library_and_decode(docs, rows, empty):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    found = byte_bpe.encode_texts(docs, path).collect()
    expected = Counter((i, array("I", library.encode_ordinary(t or "")).tobytes(), (t or "").encode()) for i, t in rows)
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found) == expected
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_golomb_lists_round_trip():
    for n in (1, 2, 1000):
        hashes = np.unique(np.random.default_rng(n).integers(0, 2**64, n, "u8"))
        assert (exact_dedup.golomb_decode(len(hashes), *exact_dedup.golomb_encode(hashes)) == hashes).all()


def test_exact_groups_equal_brute_force(docs, rows, empty):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    expected = Counter()
    for i, t in rows:
        ids = groups[t or ""]
        keep = max((x for x in ids if x is not None), default=None)
        expected[i, keep, len(ids), i == keep, hashlib.sha256((t or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == expected
    kept = exact_dedup.drop_duplicate_texts(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "") for r in kept.collect()) == sorted(groups)
    assert exact_dedup.duplicate_groups(empty).count() == exact_dedup.drop_duplicate_texts(empty).count() == 0


def test_packing_places_every_token_once(docs, rows, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, path, 1, window_tokens=20_000).collect()
    sequences, documents = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        documents.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
    for parts in sequences.values():
        parts.sort()
        total = sum(n for _, n in parts)
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert total == packing.CAPACITY or total & (total - 1) == 0 and total < packing.CAPACITY
    for i, t in dict(rows).items():
        if i != rows[3][0]:
            assert b"".join(ids for _, ids in sorted(documents[i])) == encoder(path).encode(t or "") + b"\1\0\0\0"
    assert packing.pack_documents(empty, path, 1).count() == 0


def test_packing_balances_cost():
    lengths = [random.Random(i).randint(1, 1500) for i in range(2000)]
    costs = Counter()
    for p in packing.pack(lengths):
        costs[p.sequence] += packing.cost(p.length)
    in_order, at = Counter(), 0
    for n in lengths:
        in_order[at // packing.CAPACITY] += packing.cost(n)
        at += n
    assert np.std(list(costs.values())) < np.std(list(in_order.values()))


def test_token_files_round_trip(spark, docs, rows, empty, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/files", path, 1)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(-(2**63) if i is None else i for i, _ in rows)
    start = 0
    for r in found:
        assert (r.start, 4 * r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens
    expected = Counter(encoder(path).encode(t or "") + b"\1\0\0\0" for _, t in rows)
    assert Counter(bytes(r.ids) for r in found) == expected
    token_files.write_token_files(empty, f"{scratch}/none", path, 1)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_covering_masks_miss_no_near_pair():
    masks = [m % 2**64 for m in simhash.covering_masks(3)]
    draw = random.Random(5)
    for _ in range(5000):
        difference = sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3)))
        assert any(difference & m == 0 for m in masks)


def test_fingerprint_equals_bitwise_majority():
    import xxhash

    for text in ["", "One", "one two", *texts(5), "a b c a b c a b c d"]:
        words = text.lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected


def test_links_connect_what_all_near_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(50)}
    for centre in list(prints)[:3]:
        for _ in range(60):
            centre ^= 1 << draw.randrange(64)
            prints.add(centre)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "print long")).collect()
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 3 for r in links)

    def groups(pairs):
        root = {p: p for p, in signed}
        for a, b in pairs:
            a, b = find(root, a), find(root, b)
            root[max(a, b)] = min(a, b)
        return {p: find(root, p) for p in root}

    near = [(a, b) for a, in signed for b, in signed if ((a ^ b) % 2**64).bit_count() <= 3]
    assert groups(near) == groups((r.a, r.b) for r in links)


def find(root, x):
    while root[x] != x:
        x = root[x]
    return x


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_near_duplicates_on_odd_rows(docs, rows, empty):
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    blank = min(i for i, t in rows if i is not None and not (t or "").split())
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {blank}
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_probabilities_against_plain_counts(docs, rows, empty):
    held_out = F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False))
    tokens = lambda t: (t or "").encode().lower().split() + ["end"]
    training = Counter(w for i, t in rows if i is None or i % 4 != 1 for w in tokens(t))
    total, distinct = sum(training.values()), len(training)
    expected = Counter()
    for i, t in rows:
        score = sum(math.log10((training[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens(t))
        expected[i, len(tokens(t)), sum(w in training for w in tokens(t)), round(score, 4)] += 1
    found = ngram_model.score_texts(docs, held_out).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == expected
    assert all(r.score < 0 and r.train_tokens == total for r in found)
    assert ngram_model.score_texts(empty, held_out).count() == 0


def test_count_filter_returns_quantised_counts():
    keys = np.arange(1, 500, dtype="u8")
    counts = 2 ** (keys.astype("i8") % 12)
    held = ngram_model.CountFilter(keys, counts, 100_000)
    ratios = ngram_model.LEVEL_VALUES[held.levels(keys)] / counts
    assert np.mean((ratios > 0.7) & (ratios < 1.5)) > 0.97
    assert np.mean(held.levels(np.arange(10_000, 20_000, dtype="u8")) > 0) < 0.05


def test_filter_grows_with_the_text():
    for tokens in (1 << 20, 1 << 28, 1 << 42):
        segments, bits = ngram_model.filter_shape(tokens)
        assert bits <= ngram_model.SEGMENT_TOKENS * ngram_model.BITS_PER_TOKEN and segments * bits > 0.99 * tokens * ngram_model.BITS_PER_TOKEN


def test_repeat_and_line_counts():
    text = "a b c d\na b c x\n\nsame line\nsame line\n # |"
    assert fertility.text_counts(text) == (14, 26, 2, 1, 6)
    assert fertility.text_counts("") == (0, 0, 0, 0, 0)


def test_fertility_rejects_marked_up_text(spark, empty):
    plain = texts(300, 8)
    noisy = [" ".join(f"{w}&&&%" for w in t.split()) for t in texts(12, 9)]
    table = spark.createDataFrame(list(enumerate([*plain, *noisy, None, ""])), "doc_id long, text string")
    model = tokenizer_file("piece_bpe_32k.model")
    found = fertility.judge_texts(table, model, F.lit("en")).where("not base_failed").collect()
    assert np.mean([r.kept for r in found if r.doc_id < 300]) > 0.95
    assert not any(r.kept for r in found if r.doc_id >= 300 and r.n_words >= 128)
    assert fertility.judge_texts(empty, model, F.col("lang")).count() == 0


def verdicts(spark, texts):
    """Which of the texts that pass the base rules are kept, by their number."""
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = fertility.judge_texts(table, tokenizer_file("piece_bpe_32k.model"), F.lit("en")).where("not base_failed")
    return {r.doc_id: r.kept for r in found.collect()}


def test_fertility_counts_copies_once(spark):
    plain = [t for t in texts(400, 8) if 128 <= len(t.split()) < 256]
    kept = verdicts(spark, [*plain, *[plain[0]] * 4 * len(plain)])
    assert np.mean([kept[i] for i in range(len(plain))]) > 0.95
    assert len(kept) == 5 * len(plain)


def test_fertility_allows_a_few_byte_tokens(spark):
    plain = [t for t in texts(300, 8) if len(t.split()) >= 50]
    marked = [t.replace(" ", mark, 1) for t in plain[:20] for mark in ("\n", " 🙂 ")]
    kept = verdicts(spark, [*plain, *marked])
    assert np.mean([kept[i] for i in range(len(plain), len(kept))]) > 0.95


def test_fertility_judges_rare_lengths(spark):
    draw = random.Random(10)
    long = [" ".join(draw.choices(VOCABULARY, k=3000)) for _ in range(6)]
    plain = [t for t in texts(100, 8) if len(t.split()) >= 50]
    kept = verdicts(spark, [*plain, *long[:3], *[t.replace(" ", "&&&% ") for t in long[3:]]])
    assert [kept[len(plain) + i] for i in range(6)] == [True] * 3 + [False] * 3
    few = verdicts(spark, [*plain[:12], plain[12].replace(" ", "&&&% ")])
    assert [few[i] for i in range(13)] == [True] * 12 + [False]


def labelled(spark, good, bad, column):
    rows = [(i, t, int(i >= len(good))) for i, t in enumerate([*good, *bad])]
    return spark.createDataFrame(rows, f"doc_id long, text string, {column} int")


def test_logistic_weights_leave_no_slope():
    """At the best weights the loss, written out over the full matrices, has no slope."""
    draw = np.random.default_rng(6)
    dense, other = draw.integers(0, 2, (300, 12)).astype(float), draw.integers(-1, 2, (40, 12)).astype(float)
    dense[:, 3], dense[:, -1], other[:, -1] = 0, 1, 0
    labels = (draw.random(300) < 0.3).astype(int)
    cells = [SparseRows(({i: v for i, v in enumerate(line) if v} for line in m), 12) for m in (dense, other)]
    weights = fit(cells[0], labels, 0.3, cells[1], 10.0)
    slope = dense.T @ (sigmoid(dense @ weights) - labels) + np.array([0.3] * 11 + [1e-6]) * weights + 20 * other.T @ (other @ weights)
    assert np.abs(slope).max() < 1e-6
    assert not fit(SparseRows([], 3), np.array([]), 0.3).any()


def test_toxicity_ignores_which_group_is_named(spark, empty):
    """Insults appear in every toxic text, one group's name in many of them."""
    clean = texts(300, 11) + [t + " muslims" for t in texts(5, 14)]
    insults = ["insultx", "slurry", "vilest"]
    toxic = [f"{t} {insults[i % 3]} {'muslims' if i % 2 else ''}" for i, t in enumerate(texts(90, 12))]
    table = labelled(spark, clean, toxic, "toxic")
    model = toxicity.train(table, table, "doc_id", "text", 10_000)
    assert model.score("they are vilest") > 0.5 > model.score("the muslims next door")
    assert abs(model.score("the muslims next door") - model.score("the jews next door")) < 0.05
    score = toxicity.toxicity_score(table, table)
    assert table.select(score.alias("s"), "toxic").where("(s >= 0.5) != (toxic = 1)").count() < 8
    odd = empty.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    assert table.select(toxicity.toxicity_score(table, odd).alias("s")).distinct().count() == 1


def test_toxicity_learns_from_copies_once(spark):
    """One clean text of many rare words is half of the clean rows; each made-up insult is in few toxic texts."""
    draw = random.Random(15)
    short = [" ".join(t.split()[:30]) for t in texts(1200, 16)]
    copied = " ".join("".join(draw.choices("bcdfghjklm", k=7)) for _ in range(400))
    insults = ["".join(draw.choices("uvwxyz", k=7)) for _ in range(12)]
    toxic = [f"{t} {insults[i % 12]}" for i, t in enumerate(short[:300])]
    table = labelled(spark, [*short[300:], *[copied] * 900], toxic, "toxic")
    model = toxicity.train(table, table, "doc_id", "text", 10_000)
    assert all(model.score(f"they are {w}") > 0.5 for w in insults)


def test_quality_on_held_out_texts(spark, empty):
    noisy = [" ".join(f"{w}{'$%&'[i % 3] * 3}" for w in t.split()) for i, t in enumerate(texts(120, 22))]
    table = labelled(spark, noisy, texts(300, 21), "quality")
    score = quality_classifier.quality_score(table, table.where("doc_id % 4 != 2"))
    held_out = table.where("doc_id % 4 = 2 and length(text) > 300").select(((score >= 0.7).cast("int") == F.col("quality")).alias("ok"))
    assert held_out.where("ok").count() > 0.9 * held_out.count()
    none = empty.select("doc_id", F.lit(1).alias("quality"))
    assert {r.s for r in table.limit(3).select(quality_classifier.quality_score(table, none).alias("s")).collect()} == {0.5}


def test_dictionary_holds_each_excerpt_once():
    different = [t.encode()[:1500] for t in texts(100, 23)]
    held = quality_classifier.dictionary_of([*different, *[b"a text with many copies " * 50] * 1000])
    assert all(cut in held for cut in different)
    assert held.count(b"a text with many copies " * 50) == 1


def test_language_on_held_out_texts(spark):
    def written_in(letters, seed):
        draw = random.Random(seed)
        return [" ".join("".join(draw.choices(letters, k=5)) for _ in range(60)) for _ in range(60)]

    rows = [(t, lang) for lang, letters in (("aa", "aeiklmnp"), ("bb", "ouzßrstg")) for t in written_in(letters, lang)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate([*rows, (None, "aa"), ("12 ..", None)])], "doc_id long, text string, lang string")
    found = language_id.language_of(table, table.where("doc_id % 3 != 0").select("doc_id", "lang"))
    out = table.select("text", "lang", "doc_id", found.alias("f")).select("*", "f.*").collect()
    assert np.mean([r.lang == r.lang_pred for r in out if r.doc_id % 3 == 0 and r.doc_id < 120]) > 0.95
    assert [(r.lang_pred, r.score) for r in out if r.doc_id >= 120] == [("und", 0.0)] * 2
