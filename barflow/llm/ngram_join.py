"""Near-copies by the exact Jaccard similarity of word n-gram sets, counted over fragments of one global n-gram order.

The n-grams of the corpus stand in one order: by hash, with the most frequent ones last.  The order is cut into
fragments.  Of each document, the first fragment is its prefix, the share of its set in which any document that is
similar enough must meet it.  Overlaps there give candidate pairs and a first partial count, which already rules out
most of them.  The remaining fragments of the candidates are intersected one by one, and the sum over the fragments
decides.  Texts with equal sets form one class from the start, and candidates are first taken against one leading class
per n-gram: what these links join needs no further comparison, so a large family of copies costs no pair of each two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.components import components
from barflow.llm.words import LOWER, Words, mix, pieces, prefix_sums, window_hashes, window_starts
from barflow.llm.working import Workspace

FRAGMENTS = 4
#: N-grams counted in at least this many documents move to the end of the order; at most so many of them.
FREQUENT, MOST_FREQUENT = 64, 1 << 18
_COUNTED_AT_ONCE = 1 << 21


class Sets:
    """The distinct n-gram hashes of each text of a column, ascending within a text."""

    def __init__(self, texts: pa.Array, width: int):
        words = Words(texts, LOWER)
        sums = prefix_sums(words.hashes())
        starts = window_starts(words, width)
        hashes, rows = window_hashes(sums, starts, width), words.row[starts]
        short = np.flatnonzero((words.count > 0) & (words.count < width))
        if len(short):
            hashes = np.concatenate([hashes, window_hashes(sums, words.first[short], words.count[short])])
            rows = np.concatenate([rows, short])
            order = np.argsort(rows, kind="stable")
            hashes, rows = hashes[order], rows[order]
        ends = np.searchsorted(rows, np.arange(len(texts) + 1))
        for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            hashes[begin:end].sort()
        first = np.ones(len(rows), bool)
        first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        self.hash, self.row = hashes[first], rows[first]
        self.size = np.bincount(self.row, minlength=len(texts))
        self.begin = np.cumsum(self.size) - self.size

    def signatures(self) -> np.ndarray:
        """One hash for each whole set; equal sets share it."""
        sums = np.zeros(len(self.hash) + 1, np.uint64)
        np.cumsum(mix(self.hash + np.uint64(0x632BE59BD9B4E019)), out=sums[1:])
        return mix(sums[self.begin + self.size] - sums[self.begin] + self.size.astype(np.uint64)).view(np.int64)


def _often(hashes: list[np.ndarray]) -> pa.RecordBatch:
    found, seen = np.unique(np.concatenate(hashes), return_counts=True)
    found, seen = found[seen > 2], seen[seen > 2]
    none = pa.nulls(len(found))
    return pa.RecordBatch.from_arrays(
        [none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.int64()),
         pa.array(found.view(np.int64)), pa.array(seen)], ["id", "text_key", "class", "size", "hash", "seen"])


def _profiles(width: int):
    """A row for each text with its class and set size, and rows that count n-grams met often by this task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in pieces(batches):
            sets = Sets(batch.column("text"), width)
            empty = sets.size == 0
            none = pa.nulls(len(empty)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(sets.signatures(), mask=empty),
                 pa.array(sets.size.astype(np.int64)), none, none], ["id", "text_key", "class", "size", "hash", "seen"])
            held.append(sets.hash)
            n += len(sets.hash)
            if n >= _COUNTED_AT_ONCE:
                yield _often(held)
                held, n = [], 0
        if held:
            yield _often(held)

    return run


def _prefixes(width: int, percent: int, frequent):
    """The n-grams in the first fragment of each text, with their place in its order; copies met by a task count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, met = frequent.value, set()
        for batch in pieces(batches):
            sets = Sets(batch.column("text"), width)
            classes = sets.signatures()
            fresh = np.zeros(len(classes), bool)
            for i, c in enumerate(classes.tolist()):
                if c not in met:
                    fresh[i] = True
                    met.add(c)
            if len(met) > 1 << 20:
                met.clear()
            often = np.zeros(len(sets.hash), bool)
            if len(last):
                at = np.minimum(np.searchsorted(last, sets.hash), len(last) - 1)
                often = last[at] == sets.hash
            before = np.concatenate([[0], np.cumsum(often)])
            own = before[sets.begin[sets.row]] if len(sets.row) else np.zeros(0, np.int64)
            ahead = before[:-1] - own  # frequent n-grams of the same text before this one
            rare = sets.size - (before[sets.begin + sets.size] - before[sets.begin])
            inside = np.arange(len(sets.hash)) - sets.begin[sets.row]
            place = np.where(often, rare[sets.row] + ahead, inside - ahead)
            length = sets.size - -(-percent * sets.size // 100) + 1
            take = (place < length[sets.row]) & fresh[sets.row]
            row = sets.row[take]
            spread = np.where(often[take], 1 + (classes[row] & 63), 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets.hash[take].view(np.int64)), pa.array(classes[row]), pa.array(sets.size[row].astype(np.int32)),
                 pa.array(place[take].astype(np.int32)), pa.array(spread.astype(np.int32))],
                ["hash", "class", "size", "place", "spread"])

    return run


def _fragments(width: int):
    """The sets of whole texts, cut at fixed points of the hash order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = Sets(batch.column("text"), width)
            part = (sets.hash >> np.uint64(62)).astype(np.int64)
            keys = sets.row * FRAGMENTS + part
            cuts = np.searchsorted(keys, np.arange(len(sets.size) * FRAGMENTS + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(sets.signatures(), FRAGMENTS)),
                 pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(sets.size))),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(sets.hash.view(np.int64)))],
                ["class", "fragment", "hashes"])

    return run


def _candidates(met: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes whose first fragments overlap enough for the whole sets to reach ``percent``.

    ``met`` has a row for each n-gram that stands in the first fragments of classes ``x`` and ``y``.  Similar sets
    share ``least`` n-grams.  So if each set is cut after its first ``size - least + 1 + spare`` n-grams, more than
    ``spare`` of the shared ones lie before both cuts.
    """
    return (met.where(100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
            .withColumn("least", F.expr(f"({percent} * (x.size + y.size) + {99 + percent}) div {100 + percent}"))
            .withColumn("spare", F.expr(f"(least - ({percent} * greatest(x.size, y.size) + 99) div 100) div 2"))
            .where("x.place < x.size - least + 1 + spare and y.place < y.size - least + 1 + spare")
            .groupBy(F.col("x.class").alias("a"), F.col("y.class").alias("b"), "least", "spare")
            .agg(F.count("*").alias("shared"))
            .where("shared > spare").select("a", "b", "least"))


def _linked(work: Workspace, pairs: DataFrame, keyed: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """The pairs whose overlap, counted fragment by fragment and summed, reaches ``least``."""
    wanted = pairs.select(F.col("a").alias("class")).unionByName(pairs.select(F.col("b").alias("class"))).distinct()
    one_text = classes.join(wanted, "class").select("first.*").alias("r")
    texts = keyed.alias("k").join(one_text, F.col("k.id").eqNullSafe(F.col("r.id"))
                                  & (F.col("k.text_key") == F.col("r.text_key")), "left_semi").select("text")
    sets = work.keep(texts.mapInArrow(_fragments(width), "class long, fragment int, hashes array<long>")
                     .dropDuplicates(["class", "fragment"]), "fragments")
    work.release()
    a, b = sets.alias("a"), sets.alias("b")
    overlaps = (pairs.alias("p").join(a, F.col("p.a") == F.col("a.class"))
                .join(b, (F.col("p.b") == F.col("b.class")) & (F.col("a.fragment") == F.col("b.fragment")))
                .select("p.a", "p.b", "least", F.size(F.array_intersect("a.hashes", "b.hashes")).alias("partial")))
    return (overlaps.groupBy("a", "b", "least").agg(F.sum("partial").alias("shared"))
            .where("shared >= least").select("a", "b"))


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                percent: int = 75) -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of at least ``percent`` / 100.

    Compares the sets of distinct ``width``-word n-grams of lower-cased (A-Z) whole texts; a shorter text is one
    n-gram.  Returns a row per input row: ``id``, ``n_ngrams``, ``component`` (the smallest id in the linked group),
    ``text_key`` (a hash of the text) and ``leads`` (true for the row that stands for its group).  Null and wordless
    texts have an empty set, link with nothing and lead themselves.  Rows that repeat an id count as rows of their
    own; fully repeated rows share every value.  Null ids take part, and name a component only if it has no other.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-copies")
    keyed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(text_column).alias("text_key"))
    id_type = keyed.schema["id"].dataType.simpleString()
    profile = work.keep(keyed.select(F.col("id").cast("long"), "text", "text_key").mapInArrow(
        _profiles(width), "id long, text_key long, class long, size long, hash long, seen long"), "profile")
    rows = profile.where("size is not null").select("id", "text_key", "class", "size")
    top = (profile.where("hash is not null").groupBy("hash").agg(F.sum("seen").alias("seen"))
           .where(F.col("seen") >= FREQUENT).orderBy(F.desc("seen"), "hash").limit(MOST_FREQUENT).toPandas())
    frequent = spark.sparkContext.broadcast(np.sort(top["hash"].to_numpy(np.int64).view(np.uint64)))

    prefixes = keyed.select("text").mapInArrow(_prefixes(width, percent, frequent),
                                               "hash long, class long, size int, place int, spread int")
    together = Window.partitionBy("hash", "spread")  # frequent n-grams are dealt over many tasks
    shared = work.keep(
        prefixes.withColumn("low", F.min("class").over(together)).withColumn("high", F.max("class").over(together))
        .withColumn("met", F.count("*").over(together) * F.when(F.col("spread") > 0, 64).otherwise(1))
        .where("spread > 0 or low < high").groupBy("hash", "class", "size", "place").agg(F.max("met").alias("met")), "shared")
    work.release()

    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")
    classes = work.keep(rows.where("class is not null").groupBy("class").agg(F.min(first).alias("first")), "classes")
    # a text whose n-grams are met most often is nearest to all others of its family, so it leads
    central = shared.groupBy("class").agg((F.sum("met") / F.max("size")).alias("rank"))
    leading = (shared.join(central, "class").groupBy("hash")
               .agg(F.max(F.struct("rank", "class", "size", "place")).alias("lead")).select("hash", "lead.*"))
    met = (leading.alias("x").join(shared.alias("y"), F.col("x.hash") == F.col("y.hash"))
           .where(F.col("x.class") != F.col("y.class")))
    pairs = work.keep(_candidates(met, percent), "leading-pairs")
    work.release()
    links = work.keep(_linked(work, pairs, keyed, classes, width), "links")
    joined = components(work, links)
    work.release()

    labelled = work.keep(shared.join(joined, shared["class"] == joined["node"], "left")
                         .select("hash", "class", "size", "place", F.coalesce("component", "class").alias("label")), "labelled")
    met = (labelled.alias("x").join(labelled.alias("y"), F.col("x.hash") == F.col("y.hash"))
           .where("x.class < y.class and x.label <> y.label"))
    pairs = work.keep(_candidates(met, percent), "other-pairs")
    work.release()
    more = work.keep(_linked(work, pairs, keyed, classes, width), "links")
    work.release()

    groups = components(work, links.unionByName(more))
    named = (classes.join(groups, classes["class"] == groups["node"], "left")
             .select("class", "first", F.coalesce("component", "class").alias("group")))
    lowest = named.groupBy("group").agg(F.min("first").alias("lead"))
    named = named.join(lowest, "group").select("class", "lead")
    return (rows.join(named, "class", "left")
            .select(F.col("id").cast(id_type), F.col("size").alias("n_ngrams"),
                    F.when(F.col("lead").isNull(), F.col("id")).otherwise(F.col("lead.id")).cast(id_type).alias("component"),
                    "text_key",
                    (F.col("lead").isNull() | (F.col("id").eqNullSafe(F.col("lead.id"))
                                               & (F.col("text_key") == F.col("lead.text_key")))).alias("leads")))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of the documents table: five-word shingles, similarity 0.75 or more."""
    found = near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.col("n_ngrams").alias("n_shingles"),
                        F.col("component").alias("component_id"))
