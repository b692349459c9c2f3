"""Quality rules: fixed repetition limits, and robust multivariate outliers of each language and source.

What is usual differs between languages and sources, and each of them holds junk of its own.  So the centre and the
covariance of a few statistics are estimated for every language and source by the minimum covariance determinant: the
three quarters of its texts that lie closest together.  A text far outside, by Mahalanobis distance, is rejected.  The fewer
texts a source has in a language, the more the estimate of the whole language counts as well, and likewise that of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.llm.words import WHITE, Words, pieces, prefix_sums, window_hashes, window_starts
from barflow.llm.working import Workspace

SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_BEGINS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_IN_WORD = ~WHITE

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct"]


def _repeated(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for each hash that its own text has twice or more."""
    out = np.zeros(len(hashes), bool)
    for a, b in zip(begins.tolist(), ends.tolist()):
        own = np.sort(hashes[a:b])
        twice = own[1:][own[1:] == own[:-1]]
        if len(twice):
            out[a:b] = np.isin(hashes[a:b], twice)
    return out


def text_counts(texts: pa.Array, width: int = 5) -> dict[str, np.ndarray]:
    """What ``COUNTS`` names, for each whole text of a column."""
    words = Words(texts)
    data, cuts, n = words.data, words.offsets, len(texts)

    def total(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask[data], dtype=np.int64)])[cuts])

    hashes = words.hashes()
    starts = window_starts(words, width)
    ends = np.cumsum(np.maximum(words.count - width + 1, 0))
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    again = starts[_repeated(window_hashes(prefix_sums(hashes), starts, width), begins, ends)]
    steps = np.bincount(again, minlength=len(hashes) + 1) - np.bincount(again + width, minlength=len(hashes) + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(steps)[:len(hashes)] > 0)])
    distinct, doubled = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in range(n):
        own = np.sort(hashes[words.first[i]:words.first[i + 1]])
        distinct[i] = np.count_nonzero(own[1:] != own[:-1]) + (len(own) > 0)
        lines = [x for x in data[cuts[i]:cuts[i + 1]].tobytes().split(b"\n") if x and not x.isspace()]
        doubled[i] = len(lines) - len(set(lines))
    return {"n_words": words.count, "word_chars": total(_BEGINS_CHARACTER & _IN_WORD), "n_symbols": total(_IS_SYMBOL),
            "n_dup_lines": doubled, "n_repeat_words": np.diff(covered[words.first]),
            "n_distinct": distinct}


#: Statistics of a text and the least standard deviation that they are given.  The added constants draw short texts,
#: whose shares vary most, towards common values.
STATISTICS = {
    "ln((c.word_chars + 150) / (c.n_words + 30))": 0.02,
    "ln(c.n_symbols / (c.n_words + 30) + 0.1)": 0.05,
    "ln((c.n_distinct + 30) / (c.n_words + 30))": 0.05,
}
CLOSEST = 0.75  # share of the texts that an estimate rests on
_WIDEN = 1.61  # makes the covariance of the closest 75 % of normal data that of all, for three dimensions
STEPS = 4
HALFWAY = 50  # texts with which a group's own estimate counts as much as that of the group around it
LIMIT = 7.0
_PAIRS = [(i, j) for i in range(len(STATISTICS)) for j in range(i, len(STATISTICS))]


def with_counts(docs: DataFrame, text_column: str, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of the text's counts."""
    counts = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_column):
            found = text_counts(batch.column(text_column))
            struct = pa.StructArray.from_arrays([pa.array(found[c].astype(np.int64)) for c in COUNTS], COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, counts)]))


def _invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn each group's covariance columns into those of its inverse."""
    least = np.diag(np.square(list(STATISTICS.values())))
    for frame in frames:
        matrix = np.empty((len(frame), len(least), len(least)))
        for i, j in _PAIRS:
            matrix[:, i, j] = matrix[:, j, i] = frame[f"s{i}{j}"].fillna(0)
        inverse = np.linalg.inv(matrix + least)
        yield frame.assign(**{f"s{i}{j}": inverse[:, i, j] for i, j in _PAIRS})


def _distance(point: str) -> str:
    terms = [f"{1 if i == j else 2} * s{i}{j} * ({point}[{i}] - m{i}) * ({point}[{j}] - m{j})" for i, j in _PAIRS]
    return " + ".join(terms)


def _estimates(work: Workspace, points: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group's closest texts, by repeated concentration; a row for each group."""
    size = range(len(STATISTICS))
    columns = ", ".join(["g string", *(f"m{i} double" for i in size), *(f"s{i}{j} double" for i, j in _PAIRS)])
    middle = work.keep(points.groupBy("g").agg(*(F.percentile_approx(F.col("x")[i], 0.5).alias(f"m{i}") for i in size)), "middle")
    spread = points.join(middle, "g").groupBy("g", *(f"m{i}" for i in size)).agg(
        *(F.pow(1.4826 * F.percentile_approx(F.abs(F.col("x")[i] - F.col(f"m{i}")), 0.5), F.lit(2)).alias(f"s{i}{i}") for i in size))
    now = spread.select("g", *(f"m{i}" for i in size),
                        *((F.col(f"s{i}{j}") if i == j else F.lit(0.0)).alias(f"s{i}{j}") for i, j in _PAIRS))
    now = work.keep(now.mapInPandas(_invert, columns), "estimates")
    for _ in range(STEPS):
        far = points.join(now, "g").select("g", "x", F.expr(_distance("x")).alias("far"))
        limits = work.keep(far.groupBy("g").agg(F.percentile_approx("far", CLOSEST).alias("limit")), "limits")
        now = far.join(limits, "g").where("far <= limit").groupBy("g").agg(
            *(F.avg(F.col("x")[i]).alias(f"m{i}") for i in size),
            *((_WIDEN * F.covar_pop(F.col("x")[i], F.col("x")[j])).alias(f"s{i}{j}") for i, j in _PAIRS))
        now = work.keep(now.mapInPandas(_invert, columns), "estimates")
    return now


def judged(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
           name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name``: the counts of the text, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 10 words, as null and empty texts do, or if over a fifth of its
    words stand in five-word runs that it repeats.  Of the rest, those farther than ``LIMIT`` from the centre of their
    language and source are rejected.  A null language or source is a group like any other.  Squared distances from the
    source, the language and all texts are averaged, with weights that grow with the number of texts in each.  Every row is judged
    by itself, so repeated rows get the same verdict.  ``name`` must not be a column of ``docs``.
    """
    if name in docs.columns:
        raise ValueError(f"the documents already have a column {name}")
    work = Workspace(docs.sparkSession, "quality")
    failed = "c.n_words < 10 or 100 * c.n_repeat_words > 20 * c.n_words"
    point = F.array(*(F.expr(s) for s in STATISTICS))
    lang, source = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in (lang_column, source_column))
    narrow = docs.select(lang.alias("lang"), source.alias("source"), F.col(text_column).alias("text"))
    points = work.keep(with_counts(narrow, "text", "c").where(f"not ({failed})").select("lang", "source", point.alias("x")),
                       "points")
    sizes = points.groupBy("lang", "source").agg(F.count("*").alias("n")).withColumn("n_lang", F.sum("n").over(Window.partitionBy("lang")))
    own, around = (F.col(n) / (F.col(n) + HALFWAY) for n in ("n", "n_lang"))
    levels = [(F.to_json(F.array("lang", "source")), own), (F.to_json(F.array("lang")), (1 - own) * around), (F.lit("all"), (1 - own) * (1 - around))]
    groups = work.keep(sizes.select("lang", "source", F.inline(F.array(*(F.struct(g.alias("g"), w.alias("weight")) for g, w in levels)))), "groups")
    estimates = _estimates(work, points.join(groups, ["lang", "source"]).select("g", "x"))
    parts = F.collect_list(F.struct("weight", *(c for c in estimates.columns if c != "g")))
    by_source = work.keep(groups.join(estimates, "g").groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(parts.alias("parts")),
                          "by-source")

    limits = by_source.select(F.struct(*by_source.columns).alias("_of"))
    counted = with_counts(docs, text_column, name)
    found = counted.join(limits, (lang == F.col("_of._lang")) & (source == F.col("_of._source")), "left")
    point = F.array(*(F.expr(s.replace("c.", f"`{name}`.")) for s in STATISTICS))
    base = F.expr(failed.replace("c.", f"`{name}`."))

    def squared(part: Column) -> Column:
        terms = ((1 if i == j else 2) * part[f"s{i}{j}"] * (point[i] - part[f"m{i}"]) * (point[j] - part[f"m{j}"]) for i, j in _PAIRS)
        return part["weight"] * reduce(Column.__add__, terms)

    distance = F.sqrt(F.aggregate("_of.parts", F.lit(0.0), lambda total, part: total + squared(part)))
    verdict = F.struct(f"{name}.*", base.alias("base_failed"), distance.alias("distance"),
                       (~base & F.coalesce(distance <= LIMIT, F.lit(True))).alias("kept"))
    return found.select(*(counted[c] for c in docs.columns), verdict.alias(name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judged(docs).select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
                               "quality.n_repeat_words", "quality.base_failed", "quality.kept", "quality.distance")
