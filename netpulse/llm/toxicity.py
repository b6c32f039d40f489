"""Toxicity of whole texts, by insults that a string-kernel machine finds.

The machine is trained on the driver from a bounded sample of labelled texts
and sent to the tasks, where it scores every word of every text.  A logistic
function of a text's highest word scores, of the number of words above zero
and of the text's length gives the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm.string_kernel import WordMachine, train_machine
from netpulse.sources.tables import read_table

#: Labelled texts trained on: at most so many toxic ones, and so many others.
MOST_TOXIC = 1_000
MOST_CLEAN = 2_000
#: Longer texts are scored like all others but not trained on.
TRAINED_CHARS = 10_000
FEATURES = 7


def text_features(scores: np.ndarray) -> list[float]:
    top = np.sort(np.concatenate([np.partition(scores, -3)[-3:] if len(scores) > 3 else scores, [-1.0] * 3]))[:-4:-1]
    hits = int((scores > 0).sum())
    return [1.0, *np.clip(top, -1, 1).tolist(), np.log1p(hits), np.log1p(len(scores)), np.log1p(1000 * hits / (len(scores) + 50))]


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, keep: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression with a ridge penalty, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = logistic(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep * np.eye(len(w)), x.T @ (y - p) - keep * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[WordMachine, np.ndarray]:
    """The word machine and the text weights, from ``docs`` (id, text) and their ``labels`` (id, label).

    The sample is drawn by the hash of the ids before any text is moved.
    """
    known = docs.where(F.length("text").between(1, TRAINED_CHARS)).select("id").join(labels, "id").orderBy(F.xxhash64("id"), "id")
    rows = []
    for label, most in ((0, MOST_CLEAN), (1, MOST_TOXIC)):
        sample = known.where(F.col("label") == label).select("id").limit(most)
        rows += [(text, bool(label)) for text in docs.join(F.broadcast(sample), "id").select("text").toArrow()["text"].to_pylist() if text]
    texts, labels = [t for t, _ in sorted(rows)], [x for _, x in sorted(rows)]
    machine = train_machine(texts, labels)
    features = np.array([text_features(machine.score_text(t)) for t in texts]).reshape(-1, FEATURES)
    weights = fit_logistic(features, np.array(labels, float)) if any(labels) else np.array([-5.0] + [0.0] * (FEATURES - 1))
    return WordMachine(machine.table, machine.bias), weights


def text_scores(texts: pa.Array, machine: WordMachine, weights: np.ndarray) -> np.ndarray:
    features = [text_features(machine.score_text(t.as_py())) for t in texts]
    return logistic(np.array(features).reshape(-1, FEATURES) @ weights)


def score_toxicity(docs: DataFrame, machine: WordMachine, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without the text, with ``toxicity`` between 0 and 1.  NULL texts are empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(text_scores(batch.column(0), machine, weights))], names)

    others = [c for c in docs.columns if c != text_col]
    names = [*others, "toxicity"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema)
    return docs.select(text_col, *others).mapInArrow(score, f"{kinds}, toxicity double")


def classify_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "toxic") -> DataFrame:
    """``id_col``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5) for every row of ``docs``.

    Learns from rows of ``labels`` with a label of 0 or 1 that aren't held out
    (a NULL ``held_out`` is false); only the text is looked at.  Repeated and
    empty texts are scored like any other.  Without a toxic example all texts
    count as clean.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    machine, weights = train_toxicity(docs.where(~F.col("held_out")).select("id", "text"), marks)
    return score_toxicity(docs, machine, weights).select(
        F.col("id").alias(id_col), "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def one_in_five(id_col: str = "doc_id") -> Column:
    """Which documents are held out of training: a fifth, by the checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't classified as toxic, in all their columns."""
    marks = labels.select(F.col(id_col).alias("id"), F.col("toxic").alias("label"))
    known = docs.where(~F.coalesce(one_in_five(id_col), F.lit(False))).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    machine, weights = train_toxicity(known, marks)
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(text_scores(batch.column(at), machine, weights) < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    return classify_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), one_in_five())
