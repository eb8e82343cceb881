"""Quality of documents by ordinal regression on graded ratings.

A cumulative-link model has one weight for each hashed text feature and an
ordered threshold between neighbouring grades, so all grades share the weights of
shapes and words. It gives the expected grade and the probability of at least a
wanted grade, by which documents are selected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.tables import labelled_sample, table

SHAPES, WORDS = 1024, 1 << 17  # buckets of token shapes and of words
SIZE = SHAPES + 32 + WORDS
SHAPE, WORD = 5.0, 0.3         # scales of their values: shapes are learnt sooner than single words
MARKS = re.compile(r"[\W_]+")
RUNS = [(re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "9"), (re.compile(r"([^\w])\1+"), r"\1")]


def token_bucket(token: str) -> int:
    """Buckets of a token's word and of its shape, as one number: word times ``SHAPES`` plus shape.

    The shape is made of runs of letters, digits and marks, and whether it shouts.
    """
    shape = token
    for run, mark in RUNS:
        shape = run.sub(mark, shape)
    word = crc32(MARKS.sub("", token).lower().encode()) % WORDS
    return word * SHAPES + crc32(f"{shape}{len(token) > 2 and token.isupper()}".encode()) % SHAPES


class Buckets(dict):
    """Buckets of the tokens seen so far."""

    def __missing__(self, token: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[token] = found = token_bucket(token)
        return found


def text_features(text: str | None, buckets: Buckets) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of the features that a text has.

    They are the shares of the token shapes, marks for length and repetition, and
    the words, each of which counts once.
    """
    tokens = (text or "").split()
    both = np.fromiter(map(buckets.__getitem__, tokens), np.int64, len(tokens))
    shapes = np.bincount(both % SHAPES, minlength=SHAPES)
    used, words = np.flatnonzero(shapes), np.unique(both // SHAPES)
    marks = [SHAPES + min(len(tokens).bit_length(), 15), SHAPES + 16 + int(10 * len(set(tokens)) / max(len(tokens), 1))]
    values = np.r_[SHAPE * shapes[used] / max(len(tokens), 1), SHAPE / 2, SHAPE / 2, np.full(len(words), WORD)]
    return np.r_[used, marks, SHAPES + 32 + words], values.astype(np.float32)


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade or a lower one, without the highest, by the weighted sum of the features."""
        return 1 / (1 + np.exp(np.clip(scores[:, None] - self.thresholds, -30, 30)))


def fit(x: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by Adam; ``grades`` count from 0 and the highest occurs."""
    top = int(grades.max(initial=0))
    row = np.repeat(np.arange(len(x)), [len(ids) for ids, _ in x])
    ids, values = (np.concatenate([f[k] for f in x]) if x else np.zeros(0, int) for k in (0, 1))
    known, ids = np.unique(ids, return_inverse=True)
    size = len(known)
    params = np.r_[np.zeros(size), np.linspace(-1, 1, top)]
    mean, square = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(len(x))
    for step in range(1, steps + 1):
        scores = np.bincount(row, values * params[ids], len(x))
        bounds = np.c_[np.zeros(len(x)), OrdinalModel(params[:size], params[size:]).at_most(scores), np.ones(len(x))]
        low, high = bounds[rows, grades], bounds[rows, grades + 1]
        share = np.maximum(high - low, 1e-9)
        slope = np.zeros((len(x), top + 2))
        slope[rows, grades + 1] += high * (1 - high) / share
        slope[rows, grades] -= low * (1 - low) / share
        gradient = np.r_[np.bincount(ids, values * (low + high - 1)[row], size), slope[:, 1:-1].sum(axis=0)] / max(len(x), 1)
        gradient[:size] -= decay * params[:size]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        params = params + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        params[size:] = np.maximum.accumulate(params[size:])
    weights = np.zeros(SIZE, np.float32)
    weights[known] = params[:size]
    return OrdinalModel(weights, params[size:])


def train(docs: DataFrame, ratings: DataFrame, per_grade: int = 3000) -> OrdinalModel:
    """The model of at most ``per_grade`` documents of each grade 0, 1 and 2 of ``doc_id, grade``."""
    def featurize(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        buckets = Buckets()
        for texts in batches:
            yield pd.DataFrame([text_features(t, buckets) for t in texts], columns=["ids", "values"])

    sample = labelled_sample(docs, ratings, F.col("grade"), per_grade)
    rows = sample.select("label", F.pandas_udf(featurize, "ids array<int>, values array<float>")("text").alias("x"))
    rows = rows.select("label", "x.*").toPandas()
    features = [(np.asarray(ids, np.int64), np.asarray(values, np.float32)) for ids, values in zip(rows["ids"], rows["values"])]
    return fit(features, rows.label.to_numpy(np.int64))


def grade_documents(docs: DataFrame, model: OrdinalModel, wanted: int = 1, least: float = 0.5) -> DataFrame:
    """``doc_id, expected_grade, tail_probability, keep`` of every document.

    ``tail_probability`` is that of grade ``wanted`` or better; ``keep`` asks for
    ``least`` of it. Null texts count as empty, and repeated rows get equal results. A
    model of a single grade keeps all.
    """
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        buckets = Buckets()
        for texts in batches:
            scores = [values @ model.weights[ids] for ids, values in (text_features(t, buckets) for t in texts)]
            above = 1 - model.at_most(np.array(scores, np.float64))
            tail = above[:, wanted - 1] if above.shape[1] >= wanted else np.ones(len(texts))
            yield pd.DataFrame({"expected_grade": above.sum(axis=1), "tail_probability": tail, "keep": tail >= least})

    graded = F.pandas_udf(grade, "expected_grade double, tail_probability double, keep boolean")
    return docs.select("doc_id", graded(F.col("text")).alias("g")).select("doc_id", "g.*")


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades of every document: 0 poor, 1 good but toxic, 2 good and clean."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    ratings = labels.where("quality is not null").select("doc_id", grade.alias("grade"))
    return grade_documents(docs, train(docs, ratings))
