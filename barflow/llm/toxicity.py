"""Toxicity scores by a factorization machine over hashed terms.

Every term has a weight and a short vector; the vectors of two terms that a text contains together add their product.  So
the model also learns what a pair says that neither word says alone, such as an insult next to the name of a group.  The
terms of a text are its words in lower case and their beginnings, which also catch inflected and compound forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.words import TERMS, Words, pieces
from barflow.llm.working import Workspace

#: Bounds of what the model is fitted on: labelled texts, and terms that differ most between the labels.
MOST_LABELLED, MOST_TERMS = 40_000, 4096
FACTORS, STEPS, BATCH = 4, 400, 2048
BEGINNINGS = (5, 7)  # bytes


@dataclass
class Machine:
    """Fitted weights; ``terms`` holds ascending 64-bit hashes."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Probabilities for ``n`` texts from pairs of a text and a position in ``terms``, each given once."""
        total = self.bias + np.bincount(text, self.weights[term], n)
        for f in self.factors.T:
            total += (np.bincount(text, f[term], n) ** 2 - np.bincount(text, f[term] ** 2, n)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(terms: np.ndarray, texts: pa.ListArray, labels: np.ndarray, seed: int = 7) -> Machine:
    """Minimise the regularised log loss with Adam; ``texts`` lists the positions in ``terms`` that each text contains.

    Every step takes the next ``BATCH`` texts in a shuffled order, so neither memory nor time grows with the sample.
    """
    n, size = len(labels), len(terms)
    rng = np.random.default_rng(seed)
    first, every = texts.offsets.to_numpy(), texts.values.to_numpy()
    order = rng.permutation(n)
    rate = np.clip(labels.mean() if n else 0.0, 1e-4, 1 - 1e-4)
    values = np.zeros((2 + FACTORS, size))  # the bias, repeated; weights; factors
    values[0] = np.log(rate / (1 - rate))
    values[2:] = rng.normal(0, 0.05, (FACTORS, size))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1 if n and size else 1):
        taken = order[np.arange((step - 1) * BATCH, (step - 1) * BATCH + min(BATCH, n)) % n]
        text = np.repeat(np.arange(len(taken)), first[taken + 1] - first[taken])
        term = np.concatenate([every[first[t]:first[t + 1]] for t in taken])
        error = (Machine(terms, values[0, 0], values[1], values[2:].T).scores(text, term, len(taken)) - labels[taken]) / len(taken)
        slope = 1e-5 * values
        slope[0] = error.sum()
        slope[1] += np.bincount(term, error[text], size)
        for own, change in zip(values[2:], slope[2:]):
            others = np.bincount(text, own[term], len(taken))[text] - own[term]
            change += np.bincount(term, error[text] * others, size)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        pace = 0.05 * (1 - (step - 1) / STEPS)
        values -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Machine(terms, values[0, 0] if size else np.log(rate / (1 - rate)), values[1], values[2:].T)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of each term."""
    words = Words(texts, TERMS)
    kinds = [words.hashes(), *(words.beginnings(n) for n in BEGINNINGS)]
    return np.tile(words.row, len(kinds)), np.concatenate(kinds).view(np.int64)


def _distinct(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a row and a term, each once, ordered by row."""
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    new = np.ones(len(rows), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], terms[new]


def _known(terms: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a row and a position in ``terms`` that occur in ``texts``."""
    rows, hashes = _terms(texts)
    if not len(terms):
        return rows[:0], rows[:0]
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[at] == hashes
    return _distinct(rows[known], at[known])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and in how many toxic ones, each term of a piece occurs."""
    for batch in pieces(batches):
        rows, hashes = _distinct(*_terms(batch.column("text")))
        terms, at = np.unique(hashes, return_inverse=True)
        toxic = np.bincount(at, batch.column("label").to_numpy()[rows], len(terms)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(np.bincount(at, minlength=len(terms))), pa.array(toxic)],
                                         ["term", "n", "toxic"])


def trained(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit on the texts of ``docs`` (``id``, ``text``) whose id has a ``label`` of 0 or 1 in ``labels`` (``id``, ``label``).

    Of more than ``MOST_LABELLED`` labels, those of the lowest id hash count.  Null texts and other labels are left out;
    repeated labels count once; an id with both labels counts for both.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    chosen = (labels.where("label in (0, 1)").select("id", F.col("label").cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("id"), "id", "label").limit(MOST_LABELLED))
    rows = work.keep(docs.select("id", "text").where("text is not null").join(F.broadcast(chosen), "id")
                     .select(F.xxhash64("id", "text").alias("key"), "text", "label"), "labelled")
    sizes = rows.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    toxic, clean = max(sizes.toxic or 0, 1), max(sizes.n - (sizes.toxic or 0), 1)
    gap = F.col("toxic") / toxic - (F.col("n") - F.col("toxic")) / clean
    telling = (rows.select("text", "label").mapInArrow(_term_counts, "term long, n long, toxic long")
               .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where("n >= 3")
               .orderBy(F.desc(F.abs(gap) / F.sqrt(F.col("n"))), "term").limit(MOST_TERMS).select("term"))
    terms = np.sort(telling.toArrow().column("term").to_numpy())

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            row, at = _known(terms, batch.column("text"))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(at.astype(np.int16)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), lists], ["key", "label", "terms"])

    sample = (rows.mapInArrow(positions, "key long, label int, terms array<smallint>")
              .orderBy("key", "label").limit(MOST_LABELLED).toArrow())  # an id may have several texts
    return fit(terms, sample.column("terms").combine_chunks(), sample.column("label").to_numpy().astype(float))


def scored(docs: DataFrame, machine: Machine) -> DataFrame:
    """``id`` and ``score`` for each row of ``docs`` (``id``, ``text``); null and empty texts score as a text of no known term."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in pieces(batches):
            scores = model.scores(*_known(model.terms, batch.column("text")), batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one in five ids, by checksum, is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    machine = trained(docs, labels.where(~held_out))
    return scored(docs, machine).select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
                                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
