"""A quality classifier that can be read: a generalised additive model with
pairwise interactions.

Each feature has a lookup table that turns its value into a contribution to the
score, and so have a few pairs of features.  Shallow trees fit them in turn, one
feature at a time, over and over, with a small step each.  Scoring a document adds
up one entry of each table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.llm.storage import stored

#: Labelled documents, drawn at random, that the tables are fitted on.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 5
TURNS, STEP = 80, 0.2

FEATURES = ("log_words", "word_length", "distinct_words", "repeated_neighbours", "distinct_lines",
            "capitals", "digits", "symbols", "exclamations", "commas_and_stops", "white_space",
            "other_marks", "beyond_ascii")
_CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
            "symbols": b"#*$%&|<>", "exclamations": b"!?", "commas_and_stops": b",.",
            "white_space": b" \t\n\r\v\f", "other_marks": b"\"'()+-/:;=@[\\]^_`{}~",
            "beyond_ascii": bytes(range(128, 256))}
_IN_CLASS = np.array([np.isin(np.arange(256), list(marks)) for marks in _CLASSES.values()], np.float64)


def text_features(text: str | None) -> np.ndarray:
    """``FEATURES`` of a whole text; all zero for one without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.zeros(len(FEATURES))
    lines = [line for line in data.split(b"\n") if line.strip()]
    bytes_of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    same = sum(a == b for a, b in pairwise(words))
    return np.array([np.log1p(len(words)), sum(map(len, words)) / len(words),
                     len(set(words)) / len(words), same / len(words), len(set(lines)) / len(lines),
                     *(_IN_CLASS @ bytes_of / len(data))])


@dataclass(frozen=True)
class AdditiveModel:
    """Edges of each feature's bins, the bins merged for pairs, and the tables."""
    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, side="right")
                         for edges, column in zip(self.edges, features.T, strict=True)])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = self.bins(features)
        total = self.start + sum(table[b] for table, b in zip(self.tables, bins, strict=True))
        for (i, j), table in self.pairs.items():
            total = total + table[bins[i] * PAIR_BINS // BINS, bins[j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return gradient / (curvature + 1.0)


def _gain(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (curvature + 1.0)


def _tree(gradient: np.ndarray, curvature: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values for each bin of a tree on one feature."""
    if depth and len(gradient) > 1:
        left = np.cumsum(gradient)[:-1], np.cumsum(curvature)[:-1]
        gain = _gain(*left) + _gain(gradient.sum() - left[0], curvature.sum() - left[1])
        cut = int(np.argmax(gain)) + 1
        return np.concatenate([_tree(gradient[:cut], curvature[:cut], depth - 1),
                               _tree(gradient[cut:], curvature[cut:], depth - 1)])
    return np.full(len(gradient), _leaf(gradient.sum(), curvature.sum()))


def _quadrants(gradient: np.ndarray, curvature: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts each of two features once: its gain and leaves."""
    best = (-1.0, np.zeros_like(gradient))
    sides = [np.arange(PAIR_BINS) < cut for cut in range(1, PAIR_BINS)]
    for rows in sides:
        for columns in sides:
            value, gain = np.zeros_like(gradient), 0.0
            for a in (rows, ~rows):
                for b in (columns, ~columns):
                    cell = np.ix_(a, b)
                    sums = gradient[cell].sum(), curvature[cell].sum()
                    gain += _gain(*sums)
                    value[cell] = _leaf(*sums)
            if gain > best[0]:
                best = gain, value
    return best


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to rows of features and their labels, 0 or 1.  Without
    rows of both labels, every score is the share of label 1."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    width = features.shape[1]
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.quantile(column, inner) if len(labels) else inner for column in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges,
                          [np.zeros(BINS) for _ in range(width)], {})
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    coarse = bins * PAIR_BINS // BINS
    total = np.full(len(labels), model.start)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(place, labels - chance, size),
                np.bincount(place, chance * (1 - chance), size))

    for _ in range(TURNS):
        for table, place in zip(model.tables, bins, strict=True):
            change = STEP * _tree(*sums(place, BINS))
            table += change
            total += change[place]
    shape = (PAIR_BINS, PAIR_BINS)
    square = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(width), 2)}
    grids = {pair: [s.reshape(shape) for s in sums(place, PAIR_BINS ** 2)]
             for pair, place in square.items()}
    for pair in sorted(grids, key=lambda p: -_quadrants(*grids[p])[0])[:PAIRS]:
        model.pairs[pair] = np.zeros(shape)
    for _ in range(TURNS // 4):
        for pair, table in model.pairs.items():
            change = STEP * _quadrants(*(s.reshape(shape) for s in sums(square[pair], PAIR_BINS ** 2)))[1]
            table += change
            total += change.ravel()[square[pair]]
    return model


def quality_scores(documents: DataFrame, labels: DataFrame, held_out: Column,
                   training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every row of ``documents`` (``doc_id``, ``text``) by how likely its
    ``quality`` in ``labels`` (``doc_id``, ``quality``) is 1.

    The model learns from at most ``training_rows`` labelled rows, drawn by a hash
    of their ids among those that ``held_out`` doesn't mark, and only from texts.
    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.  Null texts are
    empty and scored like any other.  Repeated rows give equal rows; labels that
    are null or lack an id are ignored.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id"]].assign(features=[text_features(t) for t in batch["text"]])

    marked = F.coalesce(held_out, F.lit(False)).alias("held_out")
    # Ids travel as text: pandas would turn a column with nulls into floats.
    rows = stored(documents.select(F.col("doc_id").cast("string"), "text")
                  .mapInPandas(measure, "doc_id string, features array<double>")
                  .select(F.col("doc_id").cast("long").alias("doc_id"), "features")
                  .select("doc_id", "features", marked), "features")
    labelled = rows.where("not held_out").join(labels.where("quality is not null")
                                               .select("doc_id", "quality"), "doc_id")
    # Tasks pass on little more than the rows needed: a share of the range of hashes.
    share = (training_rows + 6 * training_rows ** 0.5) / max(1, labelled.count())
    order = F.xxhash64("doc_id")
    learned = (labelled.where(order / 2.0 ** 64 + 0.5 <= min(1.0, share)).orderBy(order, "doc_id")
               .limit(training_rows).select("features", "quality").toPandas())
    features = np.array(learned["features"].tolist()).reshape(-1, len(FEATURES))
    shared = rows.sparkSession.sparkContext.broadcast(fit(features, learned["quality"].to_numpy(float)))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series(dtype=float)
        return pd.Series(shared.value.scores(np.stack(features.to_numpy())))

    return (rows.select("doc_id", "held_out", score("features").alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of them, chosen by id, is held
    out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return quality_scores(spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/labels.parquet"), held_out)
