"""The corpus jobs over a small folder of tables, and classifiers on odd rows. All texts are made up for these tests."""

import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fundscreen.llm import language_id, ngram_model, quality_classifier, queries, simhash, toxicity
from fundscreen.llm.common import chosen, labelled_sample
from fundscreen.llm.tokens import tokenizer_file

draw = random.Random(31)
WORDS = ["".join(draw.choices("aeinorst", k=draw.randint(2, 7))) for _ in range(300)]
ODD = [None, "", "½ ① 12", "word", "word", "long text with an end " * 20_000]


def prose(n):
    return " ".join(draw.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    clean = [prose(draw.randint(40, 200)) for _ in range(300)]
    near = [t.replace(t.split()[5], "changed", 1) for t in clean[:20]]
    toxic = [f"{prose(40)} vilestx {prose(20)} slurryx" for _ in range(60)]
    poor = [" ".join(f"{w}$%&#" for w in prose(80).split()) for _ in range(90)]
    return [*clean, *clean[:10], *near, *toxic, *poor, *ODD]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int("$%&#" not in (t or "$%&#")), int("vilestx" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def fold(i, folds):
    return zlib.crc32(str(i).encode()) % folds


@pytest.mark.parametrize("query, folds, held, limit, marked", [
    (queries.toxicity_scores, 5, 0, 0.5, "vilestx"), (queries.quality_scores, 4, 2, 0.7, "$%&#"),
])
def test_scores_of_held_out_texts(spark, folder, texts, query, folds, held, limit, marked):
    rows = query(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.held_out == (fold(r.doc_id, folds) == held) and r.predicted == (r.score >= limit) and 0 <= r.score <= 1 for r in rows)
    judged = [r for r in rows if r.held_out and r.doc_id < len(texts) - len(ODD)]
    positive = marked == "vilestx"
    assert np.mean([(marked in texts[r.doc_id]) == positive if r.predicted else (marked in texts[r.doc_id]) != positive for r in judged]) > 0.9


def test_checksums_of_tokens(spark, folder, texts):
    def checksums(file):
        library = Tokenizer.from_file(tokenizer_file(file))
        library.encode_special_tokens = True
        return [array("I", [*library.encode(t or "", add_special_tokens=False).ids, 1]) for t in texts]

    start = 0
    expected = []
    for i, ids in enumerate(checksums("word_bpe_49k.json")):
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_file_index(spark, folder).collect())) == expected

    whole, pieces = checksums("byte_bpe_50k.json"), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append((r.start, r.length))
        assert r.ids_crc32 == zlib.crc32(whole[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(whole[r.doc_id])
    assert all(sum(n for _, n in own) == len(whole[i]) for i, own in pieces.items()) and len(pieces) == len(texts)


def test_near_duplicate_groups_equal_all_pairs(spark, folder, texts):
    prints = [int(simhash.fingerprint(t or "")) % 2**64 for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = queries.near_duplicate_texts(spark, folder).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}
    assert len(set(group)) < len(texts) - 10


def test_pipeline_stages_drop_what_they_name(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = lambda stage: {r.doc_id for r in stage(spark, docs, folder).select("doc_id").collect()}
    clean = range(300)
    toxic = [i for i, t in enumerate(texts) if "vilestx" in (t or "")]
    poor = [i for i, t in enumerate(texts) if "$%&#" in (t or "")]
    without_toxic, without_poor = kept(corpus_pipeline.drop_toxic), kept(corpus_pipeline.drop_poor)
    assert len(without_toxic & set(clean)) > 295 and len(without_toxic & set(toxic)) < 5
    assert len(without_poor & set(clean)) > 290 and len(without_poor & set(poor)) < 5

    last = {t or "": i for i, t in enumerate(texts)}
    assert kept(corpus_pipeline.drop_copies) == set(last.values())
    groups = {r.doc_id: r.component_id for r in queries.near_duplicate_texts(spark, folder).collect()}
    one_each = kept(corpus_pipeline.drop_near_copies)
    assert len(one_each) == len(set(groups.values())) == len({groups[i] for i in one_each})


def test_pipeline_packs_what_it_keeps(spark, folder, texts):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert 250 < len(packed) == len({texts[i] or "" for i in packed}) and not any(m in (texts[i] or "") for i in packed for m in ("vilestx", "$%&#"))


def test_classifiers_take_odd_rows(spark, folder):
    """NULL, empty and very long texts, NULL and repeated ids, columns named like results, and no rows."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    learnt = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rows = [(i % 4 or None, t, "x", 1, "y") for i, t in enumerate(ODD)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, label string, score int, lang_pred string")
    both = odd.unionByName(learnt, allowMissingColumns=True)
    for score in (toxicity.toxicity_score, quality_classifier.quality_score):
        found = both.select(score(both, labels).alias("s"), "label").where("label is not null").collect()
        assert len(found) == len(ODD) and all(0 <= r.s <= 1 for r in found)
        assert odd.limit(0).select(score(odd.limit(0), labels).alias("s")).count() == 0
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = both.select(language_id.language_of(both, known).alias("f"), "label", "text").where("label is not null").collect()
    assert [r.f.lang_pred for r in found] == ["und"] * 3 + ["en"] * 3
    assert odd.limit(0).select(language_id.language_of(odd.limit(0), known.limit(0)).alias("f")).count() == 0


def test_samples_are_never_empty(spark):
    ids = spark.range(200_000)
    for share in (1e-3, 0.25, 1.0):
        assert ids.where(chosen("id", share)).count() == pytest.approx(200_000 * share, rel=0.2)
    labels = ids.select(F.col("id").alias("doc_id"), (F.col("id") % 10_000 == 0).cast("int").alias("rare"))
    sample = labelled_sample(labels.select("doc_id", F.lit("t").alias("text")), labels, "rare", 1000, "doc_id", "text")
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    assert counts[1] == 20 and 800 < counts[0] < 1200


def test_probabilities_do_not_depend_on_groups_and_segments(spark, folder, monkeypatch):
    scores = lambda: {r.doc_id: r for r in queries.text_probabilities(spark, folder).collect()}
    whole = scores()
    assert all(r.held_out == (fold(i, 5) == 1) for i, r in whole.items())
    monkeypatch.setattr(ngram_model, "GROUP_BYTES", 5_000)
    monkeypatch.setattr(ngram_model, "SEGMENT_TOKENS", 1 << 14)
    split = scores()
    assert all(split[i][:5] == r[:5] and split[i].base_score == pytest.approx(r.base_score) for i, r in whole.items())
    # False positives of the filter differ a little.
    assert np.mean([abs(split[i].score / r.score - 1) for i, r in whole.items()]) < 0.01
