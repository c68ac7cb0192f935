"""A quality classifier: an additive model of text features and pairs of them."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import documents, keeps_other_columns

FEATURES = (
    "words", "word_length", "distinct_words", "upper", "digits", "sentence_marks", "other_marks", "beyond_ascii", "words_per_line",
    "distinct_lines",
)
TRAINING_ROWS = 20_000
KEEP_FROM = 0.3
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SENTENCE_MARKS = b".,;:?'\"()-"
_OTHER_MARKS = b"!#$%&*+/<=>@[\\]^_`{|}~"
_BEYOND = bytes(range(128, 256))


def text_features(text: str | None) -> tuple[float, ...]:
    """The FEATURES of a text; NULL counts as empty."""
    raw = (text or "").encode()
    words, size = raw.split(), max(len(raw), 1)
    share = lambda chars: (len(raw) - len(raw.translate(None, chars))) / size
    lines = [line for line in raw.split(b"\n") if line]
    n = max(len(words), 1)
    return (
        math.log1p(len(words)), len(raw) / n, len(set(words)) / n ** 0.9, share(_UPPER), share(_DIGITS), share(_SENTENCE_MARKS),
        share(_OTHER_MARKS), share(_BEYOND), math.log1p(n / max(len(lines), 1)), len(set(lines)) / max(len(lines), 1),
    )


@dataclass
class AdditiveModel:
    """Log-odds as a sum of table entries: one table a feature, one for each chosen pair of features."""

    start: float
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse_cuts: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for i, (cuts, table) in enumerate(zip(self.cuts, self.tables, strict=True)):
            total += table[np.searchsorted(cuts, rows[:, i], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[
                np.searchsorted(self.coarse_cuts[i], rows[:, i], side="right"), np.searchsorted(self.coarse_cuts[j], rows[:, j], side="right")
            ]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: float, weight: float) -> float:
    return gradient / (weight + 1.0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A value for each bin from the regression tree of ``depth`` that fits the bins' gradients best."""
    g, w = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left_g**2 / (left_w + 1) + (g - left_g) ** 2 / (w - left_w + 1)
        at = int(gain.argmax()) + 1
        if gain[at - 1] > g**2 / (w + 1) + 1e-9:
            return np.concatenate([_shallow_tree(gradient[:at], weight[:at], depth - 1), _shallow_tree(gradient[at:], weight[at:], depth - 1)])
    return np.full(len(gradient), _leaf(g, w))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split of a grid into four by one cut on each side: its gain, and the cells' values."""
    best, values = 0.0, np.zeros_like(gradient)
    whole = gradient.sum() ** 2 / (weight.sum() + 1)
    for a, b in itertools.product(range(1, gradient.shape[0]), range(1, gradient.shape[1])):
        blocks = [(slice(None, a), slice(None, b)), (slice(None, a), slice(b, None)), (slice(a, None), slice(None, b)), (slice(a, None), slice(b, None))]
        sums = [(gradient[x].sum(), weight[x].sum()) for x in blocks]
        gain = sum(g * g / (w + 1) for g, w in sums) - whole
        if gain > best:
            best, values = gain, np.zeros_like(gradient)
            for x, (g, w) in zip(blocks, sums, strict=True):
                values[x] = _leaf(g, w)
    return best, values


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 32, coarse: int = 6, n_pairs: int = 5
) -> AdditiveModel:
    """Boost shallow trees on one feature after the other, then on the pairs that still explain most.

    With fewer than two classes the model gives their share, or one half
    without any rows.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(math.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return model
    grid = lambda column, n: np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1]))
    model.cuts = [grid(column, bins) for column in rows.T]
    model.coarse_cuts = [grid(column, coarse) for column in rows.T]
    model.tables = [np.zeros(len(cuts) + 1) for cuts in model.cuts]
    fine = [np.searchsorted(cuts, column, side="right") for cuts, column in zip(model.cuts, rows.T, strict=True)]
    rough = [np.searchsorted(cuts, column, side="right") for cuts, column in zip(model.coarse_cuts, rows.T, strict=True)]
    total = np.full(len(rows), model.start)
    slopes = lambda: (labels - (p := 1 / (1 + np.exp(-total))), p * (1 - p))
    for _ in range(rounds):
        for at, table in zip(fine, model.tables, strict=True):
            residual, weight = slopes()
            step = rate * _shallow_tree(np.bincount(at, residual, len(table)), np.bincount(at, weight, len(table)))
            table += step
            total += step[at]

    def cells(i: int, j: int) -> tuple[float, np.ndarray, np.ndarray]:
        shape = len(model.coarse_cuts[i]) + 1, len(model.coarse_cuts[j]) + 1
        at, (residual, weight) = rough[i] * shape[1] + rough[j], slopes()
        sums = [np.bincount(at, x, shape[0] * shape[1]).reshape(shape) for x in (residual, weight)]
        return *_quadrants(*sums), at

    ranked = sorted(itertools.combinations(range(rows.shape[1]), 2), key=lambda pair: -cells(*pair)[0])
    for _, pair in itertools.product(range(rounds // 10), ranked[:n_pairs]):
        _, values, at = cells(*pair)
        model.pairs[pair] = model.pairs.get(pair, 0) + 3 * rate * values
        total += 3 * rate * values.ravel()[at]
    return model


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on labelled documents that aren't held out, at most ``most_rows`` of them, chosen by a hash of the key.

    Labels with a NULL key or quality are left out.
    """
    chosen = (
        labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", _features_udf()("text").alias("features")).toPandas()
    features = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((rows["quality"], *features.T))  # the same model whatever order the rows came in
    return fit_additive_model(features[order], rows["quality"].to_numpy(float)[order])


def _features_udf():
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text) for text in texts], dtype=object)

    return features


def score_quality(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """Add ``column``, the chance that a text is of good quality; a column of that name is replaced."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([text_features(text) for text in texts], float).reshape(-1, len(FEATURES))))

    return docs.withColumn(column, score("text"))


@keeps_other_columns("doc_id", "text")
def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects; the others unchanged.

    Equal texts get equal scores, so they stay or go together. A NULL text
    is judged as the empty text, and a NULL ``doc_id`` only means that the
    row has no label.
    """
    scored = score_quality(docs, train_quality_model(docs, labels), "quality_of_text")
    return scored.where(F.col("quality_of_text") >= KEEP_FROM).select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = documents(spark, tables_dir)
    model = train_quality_model(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )
