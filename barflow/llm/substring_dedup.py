"""Removal of long passages that already stand in an earlier document, found through difference-cover anchors.

Two equal passages start at different word positions of their documents.  ``COVER`` is a perfect difference set modulo
``PERIOD``: for any two start positions there is a shift below ``PERIOD`` that brings both to positions of the cover.  So
it is enough to hash short anchors at cover positions, a fifth of all positions; any passage of at least ``PERIOD - 1``
words more than an anchor has one at the same place in both documents.  Around anchors that two texts share, the match is
extended to whole windows, which are compared by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.words import Words, pieces, prefix_sums, window_hashes
from barflow.llm.working import Workspace

PERIOD = 31
COVER = [1, 5, 11, 24, 25, 27]
_IN_COVER = np.isin(np.arange(PERIOD), COVER)

_TEXT_COLUMNS = "id long, text_key long, class long, n_words long, digest string, anchor long, place int"


def _anchors(window: int):
    """A row for each text with its word count and digest, and a row for each of its anchors.

    ``class`` is taken from the digest of the words; texts of the same words that a task meets again add no anchors.
    """
    length = window - PERIOD + 1
    names = [c.split()[0] for c in _TEXT_COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in pieces(batches):
            words = Words(batch.column("text"))
            n = batch.num_rows
            digests, classes, fresh = [], np.zeros(n, np.int64), np.zeros(n, bool)
            with_id = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            for i, (begin, end) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
                digest = hashlib.sha256(b" ".join(words.data[begin:end].tobytes().split()))
                digests.append(digest.hexdigest())
                c = classes[i] = int.from_bytes(digest.digest()[:8], "big", signed=True)
                if with_id[i] and words.count[i] >= window and c not in met:
                    met.add(c)
                    fresh[i] = True
            if len(met) > 1 << 20:
                met.clear()
            none = pa.nulls(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(classes), pa.array(words.count.astype(np.int64)),
                 pa.array(digests, pa.string()), none.cast(pa.int64()), none.cast(pa.int32())], names)
            place = np.arange(len(words.row)) - words.first[words.row]
            take = np.flatnonzero(_IN_COVER[place % PERIOD] & fresh[words.row] & (place + length <= words.count[words.row]))
            none = pa.nulls(len(take)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, pa.array(classes[words.row[take]]), none, none.cast(pa.string()),
                 pa.array(window_hashes(prefix_sums(words.hashes()), take, length).view(np.int64)),
                 pa.array(place[take].astype(np.int32))], names)

    return run


def _marked(lists: pa.Array, rows: np.ndarray, reach: int, n: int) -> np.ndarray:
    """True for each word that lies less than ``reach`` after a listed place of its text; ``rows`` has the texts' first words."""
    counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    at = lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(rows, counts)
    steps = np.bincount(at, minlength=n + reach + 1) - np.bincount(at + reach, minlength=n + reach + 1)[:n + reach + 1]
    return np.cumsum(steps)[:n] > 0


def _windows(window: int):
    """Every whole window that holds a shared anchor."""
    back = PERIOD - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = Words(batch.column("text"))
            n = len(words.row)
            # an anchor at p lies in the windows that start from p - back to p: look backwards from the end
            counts = batch.column("places").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            at = batch.column("places").flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], counts)
            steps = np.bincount(np.maximum(at - back, np.repeat(words.first[:-1], counts)), minlength=n + 1)
            steps = steps - np.bincount(at + 1, minlength=n + 1)[:n + 1]
            place = np.arange(n) - words.first[words.row]
            take = np.flatnonzero((np.cumsum(steps)[:n] > 0) & (place + window <= words.count[words.row]))
            row = words.row[take]
            yield pa.RecordBatch.from_arrays(
                [pa.array(window_hashes(prefix_sums(words.hashes()), take, window).view(np.int64)),
                 batch.column("class").take(pa.array(row)), batch.column("id").take(pa.array(row)),
                 pa.array(place[take].astype(np.int32))], ["window", "class", "id", "place"])

    return run


def _cut(window: int):
    """The texts without the words that listed windows cover; what stands between kept words stays as it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = Words(batch.column("text"))
            gone = _marked(batch.column("places"), words.first[:-1], window, len(words.row))
            texts, digests, removed = [], [], []
            for i in range(batch.num_rows):
                a, b = int(words.first[i]), int(words.first[i + 1])
                begin, end = int(words.offsets[i]), int(words.offsets[i + 1])
                # each word owns the bytes up to the next word; the first one also those before it
                edges = np.concatenate([[begin], words.start[a + 1:b], [end]])
                keep = np.repeat(~gone[a:b], np.diff(edges))
                kept = words.data[begin:end][keep].tobytes()
                texts.append(kept.decode())
                digests.append(hashlib.sha256(b" ".join(kept.split())).hexdigest())
                removed.append(int(gone[a:b].sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("class"), pa.array(removed, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(texts, pa.string())], ["class", "n_removed", "digest", "kept_text"])

    return run


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """Judge every word of every text: it goes if a ``window``-word passage around it also stands in a text of smaller id.

    Words are runs without ASCII white space, compared as they are.  Returns a row per input row: ``id``, ``text_key`` (a
    hash of the text), ``n_words``, ``n_removed``, ``digest`` (SHA-256 of the kept words joined by one space) and
    ``kept_text`` (null if nothing or everything was removed).  Null texts have no words.  Rows without an id keep their
    words and remove none elsewhere; rows that share an id never remove words from each other.
    """
    if window < PERIOD + 4:
        raise ValueError(f"the window must have at least {PERIOD + 4} words")
    spark = docs.sparkSession
    work = Workspace(spark, "repeats")
    keyed = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(text_column).alias("text_key"))
    scanned = work.keep(keyed.select("id", "text_key", "text").mapInArrow(_anchors(window), _TEXT_COLUMNS), "scan")
    rows = scanned.where("anchor is null").select("id", "text_key", "class", "n_words", "digest")
    anchors = scanned.where("anchor is not null").select("class", "anchor", "place")

    met_twice = work.keep(anchors.groupBy("anchor").agg(F.min("class").alias("low"), F.max("class").alias("high"))
                          .where("low < high").select("anchor"), "met-twice")
    places = work.keep(anchors.join(met_twice, "anchor").groupBy("class").agg(F.collect_set("place").alias("places")), "places")
    rows = work.keep(rows, "rows")
    work.drop("scan")  # the anchors are by far the largest table
    work.release()

    copies = work.keep(rows.where(f"id is not null and n_words >= {window}").groupBy("class", "n_words")
                       .agg(F.min(F.struct("id", "text_key")).alias("first")), "copies")
    searched = copies.join(places, "class").select("first.*", "class", "places")
    texts = work.keep(keyed.join(searched, ["id", "text_key"]).dropDuplicates(["class"])
                      .select("class", "id", "places", "text"), "texts")
    work.release()

    windows = work.keep(texts.mapInArrow(_windows(window), "window long, class long, id long, place int"), "windows")
    # stored before it is joined, so that Spark can split a window that very many documents have
    earliest = work.keep(windows.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high"), "earliest")
    repeated = (windows.join(earliest, "window").where("id > low")
                .groupBy("class").agg(F.collect_set("place").alias("places")))
    cut = work.keep(texts.drop("places").join(repeated, "class").select("class", "places", "text")
                    .mapInArrow(_cut(window), "class long, n_removed long, digest string, kept_text string"), "cut")
    work.release()

    empty = hashlib.sha256(b"").hexdigest()
    copy = F.col("id") > F.col("first.id")
    return (rows.join(copies, ["class", "n_words"], "left")
            .join(cut.withColumnRenamed("digest", "cut_digest"), "class", "left")
            .withColumn("part", F.col("id") == F.col("first.id"))
            .select("id", "text_key", "n_words",
                    F.when(copy, F.col("n_words")).when(F.col("part"), F.coalesce("n_removed", F.lit(0)))
                    .otherwise(0).cast("long").alias("n_removed"),
                    F.when(copy, F.lit(empty)).when(F.col("part"), F.coalesce("cut_digest", "digest"))
                    .otherwise(F.col("digest")).alias("digest"),
                    F.when(F.col("part") & (F.col("n_removed") < F.col("n_words")), F.col("kept_text")).alias("kept_text")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 words that an earlier document has are removed."""
    judged = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.col("digest").alias("kept_sha256"))
