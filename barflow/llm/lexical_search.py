"""Ranked lexical search over an index of bit-sliced Bloom signatures.

Each document has a Bloom signature of its terms, with further entries for terms that occur twice or four times.  The index
keeps the signatures of a block of documents as bit slices: one row for each signature position, one column for each document.
Combining the slices of a term gives a bitmap of the documents that may hold it, never missing one that does.
Adding up the weights of such bitmaps bounds the scores of all documents of a block from above.  Only documents whose
bound reaches the best scores found so far are scored, from exact term counts that lie beside the slices.

A score is whole-numbered: each term of the item adds ``weight * (10**9 * tf div (1000 * tf + 12 * m))``, where the weight
falls with the number of documents that hold the term and ``m`` grows with the length of the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.words import LOWER, Words, mix, pieces
from barflow.llm.working import Workspace

#: Reads a text as terms: runs of ASCII letters (in lower case), digits and characters beyond ASCII.
TERMS = LOWER.copy()
TERMS[[c for c in range(128) if not chr(c).isalnum()]] = 32

LEVELS = (1, 2, 4)  # term counts that have entries of their own in a signature
HASHES = 4
BITS_PER_TERM = 12
BLOCK_DOCS = 512
QUERY_BYTES = 4 << 20  # item texts that are searched for together
_FULL = 1_000_000  # what no term frequency factor reaches
_NO_ID = np.iinfo(np.int64).max

INDEX = "ids binary, lengths binary, sizes binary, terms binary, times binary, width int, slices binary, n_docs long, n_terms long"


def _places(terms: np.ndarray, level: int, turn: int, width: int) -> np.ndarray:
    """Signature positions of terms; ``width`` is a power of two."""
    return (mix(terms + np.uint64(level * HASHES + turn + 1)) & np.uint64(width - 1)).astype(np.int64)


def _block(ids, lengths, sizes, terms, times) -> dict:
    """One row of the index: exact term counts and bit slices of documents of similar size."""
    width = 1 << int(BITS_PER_TERM * max(int(sizes.max()), 4) - 1).bit_length()
    bits = np.zeros((width, (len(ids) + 7) // 8), np.uint8)
    doc = np.repeat(np.arange(len(ids)), sizes)
    for level, least in enumerate(LEVELS):
        often = times >= least
        for turn in range(HASHES):
            np.bitwise_or.at(bits, (_places(terms[often], level, turn, width), doc[often] >> 3), np.uint8(128) >> (doc[often] & 7).astype(np.uint8))
    return {"ids": ids.tobytes(), "lengths": lengths.tobytes(), "sizes": sizes.tobytes(), "terms": terms.tobytes(), "times": times.astype(np.int32).tobytes(),
            "width": width, "slices": bits.tobytes(), "n_docs": int((lengths > 0).sum()), "n_terms": int(lengths.sum())}


def indexed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The index of a table: a row for each block of at most ``BLOCK_DOCS`` documents of similar size.

    Ids are whole numbers.  Documents without terms, null texts among them, are left out; they have no score.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = None
        for batch in pieces(batches, max_bytes=4 << 20):
            words = Words(batch.column("text"), TERMS)
            hashes, rows = words.hashes(), words.row
            order = np.lexsort((hashes, rows))
            hashes, rows = hashes[order], rows[order]
            new = np.ones(len(rows), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
            at = np.flatnonzero(new)
            terms, times = hashes[at], np.diff(np.append(at, len(rows)))
            sizes = np.bincount(rows[at], minlength=batch.num_rows)
            begins = np.cumsum(sizes) - sizes
            ids = batch.column("id").fill_null(_NO_ID).to_numpy()
            kinds = np.frexp(sizes)[1]  # documents whose sizes differ by less than two times share a block
            made = []
            for kind in np.unique(kinds[sizes > 0]):
                same = np.flatnonzero(kinds == kind)
                for start in range(0, len(same), BLOCK_DOCS):
                    some = same[start:start + BLOCK_DOCS]
                    inside = np.concatenate([np.arange(begins[i], begins[i] + sizes[i]) for i in some])
                    made.append(_block(ids[some], words.count[some].astype(np.int64), sizes[some], terms[inside], times[inside]))
            layout = layout or pa.schema([("ids", pa.binary()), ("lengths", pa.binary()), ("sizes", pa.binary()), ("terms", pa.binary()), ("times", pa.binary()),
                                          ("width", pa.int32()), ("slices", pa.binary()), ("n_docs", pa.int64()), ("n_terms", pa.int64())])
            for row in made:
                yield pa.RecordBatch.from_pylist([row], layout)

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(run, INDEX)


def _holders(index: DataFrame, asked: np.ndarray) -> np.ndarray:
    """The exact number of documents that hold each of the sorted terms ``asked``."""
    shared = index.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, found = shared.value, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for terms in batch.column("terms"):
                terms = np.frombuffer(terms.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(asked, terms), len(asked) - 1)
                found += np.bincount(at[asked[at] == terms], minlength=len(asked))
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "docs"])

    counts = index.select("terms").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    out = np.zeros(len(asked), np.int64)
    for row in counts.toLocalIterator():  # no more rows than terms asked for
        out[row["term"]] = row["docs"]
    return out


class _Search:
    """One task's search: its best documents so far for each item."""

    def __init__(self, asked, weights, item_terms, item_starts, n_docs, n_terms, top):
        self.asked, self.weights, self.item_terms, self.top = asked, weights, item_terms, top
        self.starts, self.ends = item_starts[:-1], item_starts[1:]
        self.n_docs, self.n_terms = n_docs, n_terms
        self.scores = [np.zeros(0, np.int64)] * len(self.starts)
        self.ids = [np.zeros(0, np.int64)] * len(self.starts)

    def least(self, item: int) -> int:
        """The score that a document needs to enter an item's list; equal ones enter by their id."""
        return int(self.scores[item][-1]) if len(self.scores[item]) == self.top else 1

    def bounds(self, row: dict, m: np.ndarray, items: slice) -> np.ndarray:
        """Scores that no document of the block exceeds, a line for each item."""
        slices = np.frombuffer(row["slices"], np.uint8).reshape(row["width"], -1)
        used, inverse = np.unique(self.item_terms[self.starts[items.start]:self.ends[items.stop - 1]], return_inverse=True)
        starts = self.starts[items] - self.starts[items.start]
        above, before = 0.0, 0.0
        for level in range(len(LEVELS)):
            held = np.bitwise_and.reduce([slices[_places(self.asked[used], level, turn, row["width"])] for turn in range(HASHES)])
            held = np.unpackbits(held, axis=1, count=len(m)) * self.weights[used, None].astype(np.float64)
            most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else None  # the highest count without the next entry
            factor = _FULL if most is None else 10**9 * most / (1000 * most + 12 * m)
            above = above + np.add.reduceat(held[inverse], starts) * (factor - before)
            before = factor
        return above * (1 + 1e-9) + 1

    def score(self, item: int, docs: np.ndarray, counts: np.ndarray, place: np.ndarray, m: np.ndarray, ids: np.ndarray) -> None:
        """Score documents exactly and keep the best."""
        terms = self.item_terms[self.starts[item]:self.ends[item]]
        times = counts[terms[:, None], place[docs]]
        scores = (self.weights[terms, None] * (10**9 * times // (1000 * times + 12 * m[docs]))).sum(axis=0)
        scores, ids = np.append(self.scores[item], scores), np.append(self.ids[item], ids[docs])
        best = np.lexsort((ids, -scores))[:self.top]
        best = best[scores[best] > 0]
        self.scores[item], self.ids[item] = scores[best], ids[best]

    def add(self, row: dict) -> None:
        """Search a block of the index."""
        ids, lengths, sizes = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths", "sizes"))
        m = 75 + 25 * lengths * self.n_docs // self.n_terms
        step = max(1, (8 << 20) // (len(m) * max(1, len(self.item_terms) // len(self.starts))))
        for first in range(0, len(self.starts), step):
            items = slice(first, min(first + step, len(self.starts)))
            bounds = self.bounds(row, m, items)
            open_docs = {}
            for item, bound in enumerate(bounds, first):
                if len(self.scores[item]) < self.top and len(bound) > self.top:  # the likeliest documents set the mark first
                    open_docs[item] = np.argpartition(-bound, self.top - 1)[:self.top]
            self._settle(row, open_docs, m, ids, sizes)
            rest = {}
            for item, bound in enumerate(bounds, first):
                left = bound >= self.least(item)
                left[open_docs.get(item, [])] = False
                if left.any():
                    rest[item] = np.flatnonzero(left)
            self._settle(row, rest, m, ids, sizes)

    def _settle(self, row: dict, chosen: dict, m, ids, sizes) -> None:
        """Read the exact counts of the chosen documents and score them."""
        if not chosen:
            return
        docs = np.unique(np.concatenate(list(chosen.values())))
        place = np.zeros(len(ids), np.int64)
        place[docs] = np.arange(len(docs))
        wanted = np.zeros(len(ids), bool)
        wanted[docs] = True
        inside = np.repeat(wanted, sizes)
        terms, times = np.frombuffer(row["terms"], np.uint64)[inside], np.frombuffer(row["times"], np.int32)[inside]
        owner = np.repeat(place, sizes)[inside]
        at = np.minimum(np.searchsorted(self.asked, terms), len(self.asked) - 1)
        hit = self.asked[at] == terms
        counts = np.zeros((len(self.asked), len(docs)), np.int64)
        counts[at[hit], owner[hit]] = times[hit]
        for item, some in chosen.items():
            self.score(item, some, counts, place, m, ids)


def _item_blocks(items: DataFrame) -> Iterator[list]:
    """The items in lists of bounded text size, read partition by partition."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        size += len(row["text"] or "")
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(index: DataFrame, items: DataFrame, id_column: str = "item_id", text_column: str = "text", top: int = 20) -> DataFrame:
    """The ``top`` documents of an index for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Equal scores rank by id.  Documents without a term of the item are never listed, and items without terms have no rows.
    Rows of ``items`` that are equal in id and text count once.  Items are searched for in blocks of bounded size, each with one
    pass over the index, which should be a stored table.
    """
    spark = index.sparkSession
    asked_rows = items.select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text")).distinct()
    layout = f"item_id {asked_rows.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    if not n_docs:
        return spark.createDataFrame([], layout)
    work, out = Workspace(spark, "search"), None
    for block in _item_blocks(asked_rows):
        words = Words(pa.array([r["text"] for r in block], pa.string()), TERMS)
        asked, item_terms = np.unique(words.hashes(), return_inverse=True)
        if not len(asked):
            continue
        named = np.flatnonzero(words.count)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in _holders(index, asked)], np.int64)
        shared = spark.sparkContext.broadcast((asked, weights, item_terms, np.append(words.first[named], len(item_terms)), n_docs, n_terms, top))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            found = _Search(*shared.value)
            for batch in batches:
                for i in range(batch.num_rows):
                    found.add({name: batch.column(name)[i].as_py() for name in batch.schema.names})
            for item, (scores, ids) in enumerate(zip(found.scores, found.ids)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

        best = index.drop("n_docs", "n_terms").mapInArrow(run, "item long, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, block[at]["item_id"]) for i, at in enumerate(named.tolist())], f"item long, {layout.split(',')[0]}")
        ranked = work.keep(ranked.join(F.broadcast(names), "item").select(
            "item_id", "rank", F.when(F.col("doc_id") < F.lit(int(_NO_ID)), F.col("doc_id")).alias("doc_id"), "score"), "ranked")
        out = ranked if out is None else out.unionByName(ranked)
    return spark.createDataFrame([], layout) if out is None else out


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents of the documents table that match each text of the benchmark table best."""
    work = Workspace(spark, "lexical-index")
    index = work.keep(indexed(spark.read.parquet(f"{data_dir}/documents.parquet")), "index")
    return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
