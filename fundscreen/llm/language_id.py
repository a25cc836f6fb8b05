"""Language identification by a small convolutional network over bytes.

Every byte has a short vector. Filters two, three and four bytes wide slide over a window of
fixed length; the strongest response of each filter in the window goes into a softmax over
the languages. A text is scored over all its windows. Filters of all widths are applied as
one matrix product over four-byte stretches, the narrower ones padded with zero weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscreen.llm.common import labelled_sample

#: At most about so many labelled texts are learnt from, and so many windows of each.
TRAINING_ROWS = 6_000
TRAINING_WINDOWS = 3
WINDOW = 128
VECTOR = 8
WIDTHS = (2, 3, 4)
FILTERS = 16
EPOCHS = 8
BATCH = 64
RATE = 0.004
WINDOWS_AT_ONCE = 1024
UNKNOWN = "und"

letter = regex.compile(r"\p{L}").search


def windows(text: str) -> np.ndarray:
    """The text's bytes in rows of ``WINDOW``, the last one padded with zeros."""
    data = np.frombuffer(text.encode(), "u1")
    out = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), "u1")
    out.ravel()[: len(data)] = data
    return out


class ByteNetwork:
    """The network's parameters, with ReLU after the pooling, where it gives the same result."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.vectors = draw.normal(0, 0.5, (256, VECTOR)).astype("f4")
        reach, count = max(WIDTHS), FILTERS * len(WIDTHS)
        self.shape = np.repeat([[i // VECTOR < w for i in range(reach * VECTOR)] for w in WIDTHS], FILTERS, axis=0).T.astype("f4")
        self.filters = draw.normal(0, 0.3, (reach * VECTOR, count)).astype("f4") * self.shape
        self.bias = np.zeros(count, "f4")
        self.out = draw.normal(0, 0.1, (count, len(languages))).astype("f4")
        self.out_bias = np.zeros(len(languages), "f4")

    def stretches(self, rows: np.ndarray) -> np.ndarray:
        """(window, position, four neighbouring byte vectors)"""
        reach = max(WIDTHS)
        embedded = self.vectors[rows].reshape(len(rows), -1)
        return np.lib.stride_tricks.sliding_window_view(embedded, reach * VECTOR, axis=1)[:, ::VECTOR]

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        stretches = np.ascontiguousarray(self.stretches(rows))
        responses = (stretches.reshape(-1, stretches.shape[2]) @ self.filters).reshape(*stretches.shape[:2], -1)
        return stretches, responses, np.maximum(responses.max(axis=1) + self.bias, 0)

    def chances(self, strongest: np.ndarray) -> np.ndarray:
        logits = strongest @ self.out + self.out_bias
        powers = np.exp(logits - logits.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The chance of each language for each window."""
        parts = [self.chances(self.pooled(rows[i : i + WINDOWS_AT_ONCE])[2]) for i in range(0, len(rows), WINDOWS_AT_ONCE)]
        return np.concatenate(parts)

    def gradients(self, rows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        stretches, responses, strongest = self.pooled(rows)
        wrong = self.chances(strongest)
        wrong[np.arange(len(rows)), truth] -= 1
        wrong /= len(rows)
        back = (wrong @ self.out.T) * (strongest > 0)
        where = responses.argmax(axis=1)
        picked = np.take_along_axis(stretches, where[:, :, None], axis=1)
        filters = np.einsum("nf,nfk->kf", back, picked) * self.shape
        to_vectors = (back[:, :, None] * self.filters.T).reshape(len(rows), -1, max(WIDTHS), VECTOR)
        vectors = np.zeros_like(self.vectors)
        touched = rows[np.arange(len(rows))[:, None, None], where[:, :, None] + np.arange(max(WIDTHS))]
        np.add.at(vectors, touched, to_vectors)
        return [vectors, filters, back.sum(axis=0), strongest.T @ wrong, wrong.sum(axis=0)]

    def train(self, rows: np.ndarray, truth: np.ndarray, seed: int = 7) -> None:
        """Adam over shuffled batches, the rate falling to zero."""
        draw, parameters = np.random.default_rng(seed), [self.vectors, self.filters, self.bias, self.out, self.out_bias]
        first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        steps = EPOCHS * -(-len(rows) // BATCH)
        step = 0
        for _ in range(EPOCHS):
            order = draw.permutation(len(rows))
            for at in range(0, len(rows), BATCH):
                chosen = order[at : at + BATCH]
                step += 1
                for p, g, m, v in zip(parameters, self.gradients(rows[chosen], truth[chosen]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= RATE * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def sampled_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A few windows spread evenly over each text with letters."""
    for batch in batches:
        rows = [
            (label, own[i].tobytes())
            for text, label in zip(batch["text"], batch["label"]) if letter(text)
            for own in [windows(text)]
            for i in sorted({(2 * k + 1) * len(own) // (2 * TRAINING_WINDOWS) for k in range(TRAINING_WINDOWS)})
        ]
        yield pd.DataFrame(rows, columns=["label", "bytes"])


def train(docs: DataFrame, labelled: DataFrame, id_column: str, text_column: str, language: str, rows: int) -> ByteNetwork:
    known = labelled.where(F.col(language).isNotNull())
    names = sorted(r[0] for r in known.select(language).distinct().collect())
    numbered = known.select(id_column, (F.array_position(F.lit(names or [""]), F.col(language)) - 1).alias("label"))
    sample = labelled_sample(docs, numbered, "label", rows, id_column, text_column)
    found = sample.mapInPandas(sampled_windows, "label int, bytes binary").toPandas().sort_values(["bytes", "label"])
    network = ByteNetwork(names or [UNKNOWN])
    if len(found):
        network.train(np.stack([np.frombuffer(b, "u1") for b in found["bytes"]]), found["label"].to_numpy())
    return network


def language_of(
    docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language: str = "lang",
    rows: int = TRAINING_ROWS,
) -> Column:
    """A column expression for ``docs``: a struct of the language and its mean chance over all windows.

    ``labelled`` has the ids and languages to learn from; NULL languages are left out. A text
    that is NULL or has no letter is ``und`` with score 0. Only texts are looked at, so other
    columns, repeated rows and NULL ids play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labelled, id_column, text_column, language, rows))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        network, out = shared.value, []
        for at in range(0, len(texts), 200):
            part = [t if t and letter(t) else None for t in texts.iloc[at : at + 200]]
            own = [windows(t or "") for t in part]
            starts = np.cumsum([0, *map(len, own)])[:-1]
            chances = np.add.reduceat(network.predict(np.concatenate(own)), starts) / np.array([[len(w)] for w in own])
            out += [(network.languages[c.argmax()], float(c.max())) if t else (UNKNOWN, 0.0) for t, c in zip(part, chances)]
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict(F.col(text_column).cast("string"))
