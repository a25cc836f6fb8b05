"""Shared lines, phrases and periodic runs against brute force. All texts are made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fundscreen.llm import collocations, line_dedup, periodic_runs, queries

SCHEMA = "doc_id long, text string, lang string, id string, phrase string, n long, words string, marks int, `drop` int"
ODD_TEXTS = [
    None, "", "\n", " \n\t\n", "Menu\nfirst text", "  MENU \r\nÄrger\n\nlast", "äRGER\nArger", "a a a a a a", "a b " * 9, "one word",
    "x" * 5000, "to be, or not to be: to be; to be", "漢字 漢字 漢字 漢字 漢字 漢字 漢字", "a\x1cb a b a b", "line\n" * 3000 + "end", "no end of it " * 4000,
]
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Odd texts, few words in many orders, copies, NULL ids and a NULL language."""
    draw = random.Random(5)
    made = ["\n".join(" ".join(draw.choices("a B c, D e. f".split(), k=draw.randint(0, 9))) for _ in range(9)) for _ in range(60)]
    found = [(i, t, ("en", "de", None)[i % 3]) for i, t in enumerate(ODD_TEXTS + made)]
    return [*found, found[4], found[4], found[30], (None, "menu\nno id", "en"), (None, "menu\nno id", "en"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows in a table whose other columns are named like working columns."""
    return spark.createDataFrame([(*r, "i", "p", 1, "w", 2, 3) for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(A_TO_Z)


@pytest.mark.parametrize("min_documents, min_chars", [(2, 1), (4, 4), (10, 1)])
def test_shared_lines_go_from_every_text(docs, rows, min_documents, min_chars):
    holders = Counter(k for _, text, _ in rows for k in {key(line) for line in (text or "").split("\n")} if len(k) >= min_chars)
    expected = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if holders[key(line)] < min_documents]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_frequent_lines(docs, min_documents, min_chars)
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert any(dropped for *_, dropped in expected)


def test_no_rows_give_no_lines(empty):
    assert line_dedup.drop_frequent_lines(empty).count() == 0


def brute_phrases(rows, min_count, top, cover_pct):
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        held = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= cover_pct * f[part]}
        scored = []
        for p in frequent.keys() - held:
            cuts = [(1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("min_count, top, cover_pct", [(10, 2000, 50), (2, 7, 90)])
def test_phrases_equal_a_plain_count(docs, rows, min_count, top, cover_pct):
    found = collocations.collocations(docs, min_count, top, cover_pct)
    assert sorted(map(tuple, found.collect())) == sorted(brute_phrases(rows, min_count, top, cover_pct))


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_024, 3_000_000_020
    counts = [("en", "a b", 2, a), ("en", "a", 1, left), ("en", "b", 1, right), ("en", None, 0, left), ("en", None, 0, right)]
    found = collocations.rank_phrases(spark.createDataFrame(counts, collocations.COUNTS), 9, 50).first()
    assert (found.a, found.l, found.r, found.n, found.score) == (a, left, right, left + right, 1_000_000 * a * a // (left * right))


def test_no_rows_give_no_phrases(empty):
    assert collocations.collocations(empty).count() == 0


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[: len(words) - q])


def brute_runs(words, repeats=4, shortest=6):
    runs = []
    for q in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                stretch = words[start : i + q]
                if len(stretch) >= max(shortest, repeats * q) and smallest_period(stretch) == q:
                    runs.append((start, len(stretch), q))
                start = i + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search():
    draw = random.Random(2)
    for size in range(400):
        letters = draw.choices([b"a", b"b", b"c"][: draw.randint(1, 3)], k=draw.randint(0, 12))
        words = letters * draw.randint(1, 8) + draw.choices([b"a", b"b"], k=draw.randint(0, 20)) + letters[:3] * draw.randint(1, 9)
        assert periodic_runs.word_runs(words) == brute_runs(words), words
        assert periodic_runs.word_runs(words, 5, 12) == brute_runs(words, 5, 12), words


def test_long_texts_of_few_words_are_searched_whole():
    draw = np.random.default_rng(1)
    words = [b"%d" % i for i in [*draw.integers(0, 20, 30_000), *np.tile(draw.integers(0, 20, 7_000), 5)]]
    runs = periodic_runs.word_runs(words)
    start, length, period = max(runs, key=lambda run: run[1])
    assert period == 7_000 and 29_990 <= start <= 30_000 and start + length == len(words)


def test_texts_keep_one_period_of_each_run(docs, rows, empty):
    expected = []
    for i, text, _ in rows:
        words = (text or "").encode().split()
        runs = periodic_runs.word_runs(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        expected.append((i, tuple(runs), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()))
    found = periodic_runs.find_periodic_runs(docs).collect()
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.text) for r in found) == Counter(expected)
    assert periodic_runs.find_periodic_runs(empty).count() == 0


def test_summary_names_the_run_that_repeats_most_often(spark):
    texts = ["a b a b a b a b a x x x x x x", "c c c c c c c d d d d d d d", "a b c", None]
    found = queries.run_summary(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in found] == [(2, 9, 6, 1, 6000), (2, 0, 7, 1, 7000), (0, None, None, None, None), (0, None, None, None, None)]
