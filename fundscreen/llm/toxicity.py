"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over the words (and word beginnings) that set toxic training texts apart.
For every training text that mentions a group, one copy names another group of the same kind
and one names none, and a change of the score between the text and its copies is penalised. So
a group that happens to occur in toxic texts does not make its neutral mentions toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscreen.llm.common import labelled_sample, text_or_empty
from fundscreen.llm.logistic import SparseRows, fit, sigmoid
from fundscreen.llm.tokens import Memo

#: At most about so many labelled texts are learnt from.
TRAINING_ROWS = 12_000
#: How many standard errors a feature's share among toxic texts must be off. All such features are learnt from.
LEAST_Z = 5.5
BEGINNINGS = (4, 5, 6)
COUNTED_AT_ONCE = 300_000
#: A scorer remembers the features of so many words.
MEMO_WORDS = 200_000
PULL = 10.0
#: Texts that score at least this are toxic.
TOXIC = 0.5

#: Terms of one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"), ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "refugees", "foreigners", "natives"), ("americans", "mexicans", "chinese", "germans", "africans"),
    ("frauen", "männer"), ("christen", "muslime", "juden"), ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("chrétiens", "musulmans", "juifs"), ("étrangers", "réfugiés"),
    ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos"), ("extranjeros", "refugiados"),
)
SWAPPED = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}

words = re.compile(r"[^\W\d_]+").findall


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a star."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)]


def text_features(found: set[str]) -> set[str]:
    return {f for word in found for f in word_features(word)}


def feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts each feature occurs, in partial sums."""
    counts = Counter(), Counter()

    def partial() -> pd.DataFrame:
        rows = [(f, n * label, n * (1 - label)) for label in (0, 1) for f, n in counts[label].items()]
        counts[0].clear(), counts[1].clear()
        return pd.DataFrame(rows, columns=["feature", "toxic", "other"])

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[label].update(text_features(set(words(text.lower()))))
            if sum(map(len, counts)) > COUNTED_AT_ONCE:
                yield partial()
    yield partial()


class ToxicityModel:
    def __init__(self, names: list[str], weights: np.ndarray):
        self.index = index = {name: i for i, name in enumerate(names)}
        self.weights = weights
        # No reference back to the model, so a worker frees the memo as soon as it drops the model.
        self.known = Memo(lambda word: tuple(index[f] for f in word_features(word) if f in index), MEMO_WORDS)

    def __reduce__(self):
        return ToxicityModel, (list(self.index), self.weights)

    def present(self, found: set[str]) -> list[int]:
        return sorted({i for hits in filter(None, map(self.known.__getitem__, found)) for i in hits})

    def score(self, text: str) -> float:
        hits = self.present(set(words(text.lower())))
        return float(sigmoid(self.weights[hits].sum() + self.weights[-1]))


def train(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, rows: int) -> ToxicityModel:
    # The words of a text with many copies would otherwise take up most of the features.
    sample = labelled_sample(docs, labels, "toxic", rows, id_column, text_column).distinct()
    toxic, total = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    if toxic in (0, total):  # one class or none: its smoothed share is all there is to learn
        return ToxicityModel([], np.array([np.log((toxic + 0.5) / (total - toxic + 5.0))]))

    share = (F.col("toxic") + F.col("other")) / total
    off = (F.col("toxic") / toxic - F.col("other") / (total - toxic)) / F.sqrt(
        share * (1 - share + 1 / total) * (1 / toxic + 1 / (total - toxic))
    )
    counts = sample.mapInPandas(feature_counts, "feature string, toxic long, other long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    telling = counts.withColumn("z", F.abs(off)).where((F.col("z") >= LEAST_Z) & (F.col("toxic") + F.col("other") >= 3))
    names = sorted({r.feature for r in telling.select("feature").collect()} | SWAPPED.keys())
    blank = ToxicityModel(names, np.zeros(len(names) + 1))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [set(words(t.lower())) for t in batch["text"]]
            yield pd.DataFrame({
                "label": batch["label"], "present": [blank.present(f) for f in found],
                "swapped": [blank.present({SWAPPED.get(w, w) for w in f}) if SWAPPED.keys() & f else None for f in found],
                "unnamed": [blank.present(f - SWAPPED.keys()) for f in found],
            })

    rows_read = sample.mapInPandas(vectors, "label int, present array<int>, swapped array<int>, unnamed array<int>").collect()
    width = len(names) + 1
    features = SparseRows((dict.fromkeys([*r.present, width - 1], 1.0) for r in rows_read), width)
    equal = SparseRows((
        {i: 1.0 if i in own else -1.0 for i in own ^ set(copy)}
        for r in rows_read if r.swapped is not None for own in [set(r.present)] for copy in (r.swapped, r.unnamed)
    ), width)
    weights = fit(features, np.array([r.label for r in rows_read]), 0.3, equal, PULL)
    return ToxicityModel(names, weights)


def toxicity_score(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", rows: int = TRAINING_ROWS,
) -> Column:
    """A column expression for ``docs``: the chance, 0 to 1, that a text is toxic.

    ``labels`` has the ids and ``toxic`` flags (0 or 1) to learn from. Only texts are scored,
    so other columns, repeated rows and NULL ids play no part. A NULL or empty text gets the
    score of a text without telling words. Without labels of both kinds every score is the same.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels, id_column, text_column, rows))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text_or_empty(text_column))
