"""Document quality by pairwise ranking (Bradley-Terry).

Each labelled good document is preferred to each labelled bad one. A linear score is learned from
such pairs by logistic loss on the difference of their features, so only the order of documents
matters to it. The threshold is a quantile of the labelled documents' scores.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.llm.storage import bound_batches, hashed_sample

PAIRS = 40_000
STEPS = 300
LABELLED_ROWS = 20_000

_LETTER, _DIGIT, _SYMBOL = re.compile(r"[^\W\d_]+"), re.compile(r"\d"), re.compile(r"[^\w\s.,]")


def text_features(text: str | None) -> list[float]:
    """Size, characters, words and repetition of the whole text, each as a plain number."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    chars, count = max(1, len(text)), max(1, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) if words else np.zeros(1, dtype=np.int64)
    return [
        np.log1p(len(words)),
        sum(map(len, _LETTER.findall(text))) / chars,
        len(_DIGIT.findall(text)) / chars,
        len(_SYMBOL.findall(text)) / chars,
        float((lengths <= 3).mean()),
        float(lengths.mean()),
        float(lengths.std()),
        sum(map(str.isupper, words)) / count,
        sum(map(str.isalpha, words)) / count,
        len(set(words)) / count,
        len(set(zip(words, words[1:], words[2:]))) / count,
        len(set(lines)) / len(lines),
        text.count(".") / count,
        text.count("|") / count,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling, weights, and the raw score at which documents are accepted."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.centre) / self.scale, -5, 5)
        return np.hstack([scaled, scaled**2])

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.inputs(features) @ self.weights

    def scores(self, features: np.ndarray, accept_at: float) -> np.ndarray:
        """Scores from 0 to 1 in the order of the raw ones, accept_at where the raw one is the threshold."""
        shifted = self.raw(features) - self.threshold + np.log(accept_at / (1 - accept_at))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def fit_preferences(features: np.ndarray, good: np.ndarray, seed: int = 0) -> QualityModel | None:
    """Learn from pairs of a good and a bad document; None where either kind is missing."""
    if not good.any() or good.all():
        return None
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 1e-9, np.zeros(2 * features.shape[1]), 0.0)
    inputs, draw = model.inputs(features), np.random.default_rng(seed)
    preferred, other = (draw.choice(np.flatnonzero(kind), PAIRS) for kind in (good, ~good))
    differences, weights = inputs[preferred] - inputs[other], model.weights
    for _ in range(STEPS):
        wrong = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
        weights = weights + 0.5 * (differences * wrong[:, None]).mean(axis=0) - 1e-4 * weights
    raw = inputs @ weights
    # The quantile with the fewest mistakes on either side; of equally good ones, the middle.
    cuts = np.quantile(raw, np.linspace(0, 1, 1001))
    mistakes = np.array([(good & (raw < cut)).sum() + (~good & (raw >= cut)).sum() for cut in cuts])
    best = cuts[mistakes == mistakes.min()]
    return QualityModel(model.centre, model.scale, weights, float(best[len(best) // 2]))


def features_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return of(text)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_rows: int = LABELLED_ROWS
) -> QualityModel | None:
    """Fit on labels (id, label), about max_rows of them at most, chosen by a hash of the id.

    Labels that are null or have no document are left out.
    """
    bound_batches(documents.sparkSession)
    known = hashed_sample(labels.toDF("id", "label").dropna(), ["id"], max_rows)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The sample has a fixed bound, so texts need no shuffle to meet their labels.
    chosen = texts.join(F.broadcast(known), "id")
    found = chosen.select(features_column(F.col("text")).alias("features"), "label", "id").toPandas().sort_values("id")
    if found.empty:
        return None
    return fit_preferences(np.array(found["features"].tolist(), dtype=float), found["label"].to_numpy() == 1)


def quality_score(text: Column, model: QualityModel | None, accept_at: float) -> Column:
    """Score from 0 to 1 for each text; accepted ones have accept_at or more.

    Null counts as empty, and an empty text is scored by its features like any other. Without a
    model, for want of labels of both kinds, every text scores 1 and none is rejected.
    """

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        if model is None or texts.empty:
            return pd.Series(1.0, index=texts.index)
        return pd.Series(model.scores(np.array([text_features(t) for t in texts], dtype=float), accept_at))

    return of(text)
