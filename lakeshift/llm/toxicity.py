"""Toxicity scores of whole texts.

A recurrent network (see ``gru``) scores overlapping windows of every text. A document's score comes from
its most suspicious windows, so a few toxic words count in a text of any length. Labels are known for
documents only: training takes the windows that the network finds most suspicious, in toxic documents as
examples of toxicity and in others as examples of its absence, and repeats this with the improved
network.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakeshift.llm.gru import Inputs, WindowNetwork
from lakeshift.llm.words import Texts, sized

# Labelled rows that training takes at most; it reads all windows of each.
TRAINING_ROWS = 3000
# As many networks are trained, each without one part of the sample. That part sets the weights of a document's
# score, and tells which network does best on texts it has not seen: training now and then learns the sample by heart.
FOLDS = 3
ROUNDS, RATE, BATCH = 5, 0.02, 256
# Windows that a round trains on at least, counting repeats.
MIN_EXAMPLES = 4000


def _document_features(logits: np.ndarray, text_of: np.ndarray, count: int) -> np.ndarray:
    """For each text: a constant, its highest window logit and the mean of its windows."""
    top, mean = np.full(count, -8.0), np.full(count, -8.0)
    if len(logits):
        begins = np.flatnonzero(np.diff(text_of, prepend=-1))
        found = text_of[begins]
        top[found] = np.maximum.reduceat(logits, begins)
        mean[found] = np.add.reduceat(logits, begins) / np.diff(np.append(begins, len(logits)))
    return np.stack([np.ones(count), np.clip(top, -8, 8), np.clip(mean, -8, 8)], axis=1)


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - labels) + 0.1 * weights
        curve = (features.T * (p * (1 - p))) @ features + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def fitted_network(inputs: Inputs, y: np.ndarray, taken: np.ndarray, seed: int) -> WindowNetwork:
    """A network trained on the windows of the texts that ``taken`` marks; ``y`` are the texts' labels."""
    random = np.random.default_rng(seed)
    network, text_of = WindowNetwork(seed), inputs.text_of
    learned = np.flatnonzero(taken[text_of])
    clean = learned[y[text_of[learned]] == 0]
    for turn in range(ROUNDS):
        suspicion = network.logits(inputs) if turn > 1 else random.random(len(text_of))
        order = learned[np.lexsort((-suspicion[learned], text_of[learned]))]
        rank = np.arange(len(order)) - np.searchsorted(text_of[order], text_of[order])
        toxic = y[text_of[order]] == 1
        chosen = order[(rank < 2) | toxic & (turn < 2) & (rank < 6)]
        if len(clean):
            chosen = np.concatenate([chosen, random.choice(clean, len(chosen) // 3)])
        # A small sample is gone over several times.
        chosen = np.tile(random.permutation(chosen), max(1, MIN_EXAMPLES // max(1, len(chosen))))
        for k in range(0, len(chosen), BATCH):
            part = chosen[k : k + BATCH]
            network.fit_batch(inputs, part, y[text_of[part]], RATE * (1 - turn / (ROUNDS + 1)))
    return network


class ToxicityModel:
    """Scores texts from 0 to 1; 0.5 and more means toxic."""

    def __init__(self, texts: list[str], labels: list[int], seed: int = 5):
        y = np.array(labels, np.float32)
        random = np.random.default_rng(seed)
        self.network, self.weights = WindowNetwork(seed), None
        if not 0 < y.sum() < len(y):  # one class only: nothing to tell apart
            self.weights = np.array([-5.0 if not y.sum() else 5.0, 0, 0])
            return
        inputs = Inputs(Texts(pa.array(texts, pa.string())))
        fold = random.permutation(len(y)) % FOLDS
        least = np.inf
        for k in range(FOLDS):
            network, apart = fitted_network(inputs, y, fold != k, seed + k), fold == k
            features = _document_features(network.logits(inputs), inputs.text_of, len(y))[apart]
            weights = _logistic(features, y[apart])
            loss = np.mean(np.logaddexp(0, np.where(y[apart] == 1, -1, 1) * (features @ weights)))
            if loss < least:
                least, self.network, self.weights = loss, network.without_training_state(), weights

    def scores(self, column: pa.Array) -> np.ndarray:
        inputs = Inputs(Texts(column))
        features = _document_features(self.network.logits(inputs), inputs.text_of, len(column))
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``rows`` labelled documents are used: those with the lowest hash of their id, so the
    choice is random and the same on each run. Rows without a label or text are ignored. The
    network is trained in a task, and only its weights come to the driver.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.where("text is not null").select("doc_id", "text").distinct().join(F.broadcast(chosen), "doc_id")
    sample = found.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).select("text", F.col("toxic").cast("int"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, known = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            known += batch.column("toxic").to_pylist()
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(ToxicityModel(texts, known))], pa.binary())})

    fitted = sample.coalesce(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else ToxicityModel([], [])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) for each row, null and empty texts included.

    Other columns pass through; one of that name is replaced.
    """
    names = [name for name in docs.columns if name.lower() != "toxicity"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches):
            columns = {name: batch.column(name) for name in names}
            yield pa.RecordBatch.from_pydict(columns | {"toxicity": pa.array(model.scores(batch.column("text")))})

    kept = [field for field in docs.schema.fields if field.name in names]
    schema = StructType([*kept, StructField("toxicity", DoubleType())])
    return docs.select(*[docs[f"`{name}`"] for name in names]).mapInArrow(scored, schema)
