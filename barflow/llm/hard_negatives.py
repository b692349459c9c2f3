"""Hard negatives of anchor vectors, with angles to reference directions as a filter.

An anchor's positives are its most similar vectors of the same label.  A hard negative of such a pair has another label and
comes close to the positive's score, yet stays clearly below it.  So each search is a window: a range of scores, a condition
on the label and a number of vectors to find.

Every vector is stored with its norm and its angles to a few reference directions.  If two vectors have the angles a and b to
the same direction, the angle between them lies between |a - b| and a + b.  With the norms this bounds the scores of a whole
slice of similar vectors.  Exact scores, in whole numbers, are computed only where a slice can reach into an anchor's window, and
a window shrinks to what can still improve its result.

The vectors lie in tiles of bounded size, anchors in blocks, and a task compares one tile with one block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.working import Workspace

REFERENCES = 16
TILE_ROWS = 4096
BLOCK_ANCHORS = 4096
SLICE = 256
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _matrix(column: pd.Series, kind=np.float64) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(kind)


def _angled(references: dict[int, np.ndarray]) -> Callable:
    """Add norms, angles to the references of the same length, and the nearest of them."""
    def run(batches):
        for rows in batches:
            rows["norm"], rows["angles"], rows["nearest"], rows["angle"] = 0.0, None, 0, 0.0
            for size, some in rows.groupby("size"):
                values, directions = _matrix(some["values"]), references[size]
                norm = np.linalg.norm(values, axis=1)
                angles = np.arccos(np.clip(values @ directions.T / np.maximum(norm, 1e-300)[:, None], -1, 1))
                nearest = angles.argmin(axis=1)
                rows.loc[some.index, "norm"] = norm
                rows.loc[some.index, "angles"] = pd.Series(list(angles), some.index)
                rows.loc[some.index, "nearest"] = nearest
                rows.loc[some.index, "angle"] = angles[np.arange(len(some)), nearest]
            yield rows
    return run


def _score_bounds(anchor_angles, anchor_norm, angles, norm) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with the vectors of a slice."""
    low, high = angles.min(axis=0), angles.max(axis=0)
    nearest = np.maximum(np.maximum(anchor_angles - high, low - anchor_angles), 0).max(axis=1)
    farthest = np.minimum(np.minimum(anchor_angles + high, 2 * np.pi - anchor_angles - low), np.pi).min(axis=1)
    ends = []
    for cosine, outer, inner in ((np.cos(farthest), norm.min(), norm.max()), (np.cos(nearest), norm.max(), norm.min())):
        ends.append(cosine * np.where(cosine > 0, outer, inner) * anchor_norm)
    spare = 1 + 1e-6 * anchor_norm * norm.max()  # far more than rounding can add up to
    return ends[0] - spare, ends[1] + spare


def _best_of_tile(same_label: bool, wanted: int) -> Callable:
    """The best ``wanted`` vectors of a tile for each window of a block of anchors."""
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(anchors) or not len(rows):
            return pd.DataFrame({c.split()[0]: pd.Series(dtype="int64") for c in _FOUND.split(", ")})
        rows = rows.sort_values(["nearest", "angle", "id"])
        row_ids, row_labels, row_norms, row_angles = rows["id"].to_numpy(), rows["label"].to_numpy(), rows["norm"].to_numpy(), _matrix(rows["angles"])
        firsts = anchors.drop_duplicates("anchor_id").reset_index(drop=True)
        of = anchors["anchor_id"].map(pd.Series(firsts.index, firsts["anchor_id"])).to_numpy()  # each window's anchor
        ids, labels, norms, angles = firsts["anchor_id"].to_numpy(), firsts["label"].to_numpy(), firsts["norm"].to_numpy(), _matrix(firsts["angles"])
        largest = norms.max() * row_norms.max()
        if largest >= 2.0 ** 62:
            raise ValueError("the vectors are too large for whole-number scores")
        kind = np.float64 if largest < 2.0 ** 52 else np.int64  # both exact
        values, row_values = _matrix(firsts["values"], kind), _matrix(rows["values"], kind)
        low, high = anchors["low"].to_numpy().copy(), anchors["high"].to_numpy()
        found = np.zeros((3, 0), np.int64)  # window, score, id
        for start in range(0, len(rows), SLICE):
            part = slice(start, start + SLICE)
            least, most = _score_bounds(angles, norms, row_angles[part], row_norms[part])
            windows = np.flatnonzero((most[of] >= low) & (least[of] <= high))
            scored, place = np.unique(of[windows], return_inverse=True)
            scores = (values[scored] @ row_values[part].T).astype(np.int64)
            fits = (labels[scored][:, None] == row_labels[part]) == same_label
            fits &= ids[scored][:, None] != row_ids[part]
            hit = fits[place] & (scores[place] >= low[windows][:, None]) & (scores[place] <= high[windows][:, None])
            at, column = np.nonzero(hit)
            found = np.hstack([found, [windows[at], scores[place[at], column], row_ids[part][column]]])
            found = found[:, np.lexsort((found[2], -found[1], found[0]))]
            begins = np.searchsorted(found[0], found[0])
            rank = np.arange(found.shape[1]) - begins
            found = found[:, rank < wanted]
            full = found[:, np.flatnonzero(rank[rank < wanted] == wanted - 1)]
            low[full[0]] = full[1]
        return pd.DataFrame({"anchor_id": ids[of[found[0]]], "positive_id": anchors["positive_id"].to_numpy()[found[0]],
                             "positive_score": anchors["positive_score"].to_numpy()[found[0]], "id": found[2], "score": found[1]})
    return run


def hard_negatives(vectors: DataFrame, anchors: Column, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
                   scale: float = 256.0, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components become ``floor(scale * x)`` and a score is the inner product of two such vectors, a whole number.  The condition
    ``anchors`` on the columns of ``vectors`` selects the anchors.  Each has the ``positives`` best other vectors of its label as positives; for
    each of these the ``negatives`` best vectors of another label follow whose score is from ``low`` to ``high`` percent of
    the positive's.  Equal scores go by id.  There are fewer rows where fewer vectors fit, none for a negative positive score.

    Vectors that are null or empty, or hold null or non-finite components, and those without a label take no part.  Of rows with the same
    id one counts.  Only vectors of equal length are compared.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "hard-negatives")
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = (vectors.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & (F.size(vector) > 0) & usable)
            .select(F.col(id_column).cast("long").alias("id"), F.struct(
                F.col(label_column).cast("long").alias("label"), whole.alias("values"),
                F.coalesce(anchors, F.lit(False)).alias("is_anchor")).alias("v"))
            .groupBy("id").agg(F.max("v").alias("v")).select("id", "v.*", F.size("v.values").alias("size")))
    rows = work.keep(rows, "rows")
    drawn = Window.partitionBy("size").orderBy(F.xxhash64("id"))
    sample = rows.where(F.exists("values", lambda x: x != 0)).withColumn("draw", F.row_number().over(drawn)).where(F.col("draw") <= REFERENCES)
    references = {}
    for row in sample.select("size", "values").collect():  # REFERENCES for each length of vectors
        references.setdefault(row["size"], []).append(np.array(row["values"], float) / np.linalg.norm(np.array(row["values"], float)))
    sizes = [r["size"] for r in rows.select("size").distinct().collect()]
    references = {size: np.array(references.get(size, [np.eye(1, size)[0]])) for size in sizes}
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    angled = rows.mapInPandas(_angled(references), "id long, label long, values array<long>, is_anchor boolean, size int, "
                              "norm double, angles array<double>, nearest int, angle double")
    tiles = -(-max(n_rows, 1) // TILE_ROWS)
    tiled = work.keep(angled.repartitionByRange(tiles, "size", "nearest", "angle", "id").withColumn("tile", F.spark_partition_id()), "tiles")
    n_tiles = (tiled.agg(F.max("tile")).first()[0] or 0) + 1
    blocks = -(-max(n_anchors, 1) // BLOCK_ANCHORS)
    every_block = tiled.drop("is_anchor").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("tile", "block", "size")

    def search(windows: DataFrame, same_label: bool, wanted: int) -> DataFrame:
        """The best vectors for each window, over all tiles."""
        sent = (windows.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int"))
                .withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))))
        found = sent.groupBy("tile", "block", "size").cogroup(every_block).applyInPandas(_best_of_tile(same_label, wanted), _FOUND)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

    chosen = work.keep(tiled.where("is_anchor").select(F.col("id").alias("anchor_id"), "label", "values", "size", "norm", "angles"), "anchors")
    limits = np.iinfo(np.int64)
    open_windows = chosen.select("*", F.lit(-1).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("positive_score"),
                                 F.lit(int(limits.min)).alias("low"), F.lit(int(limits.max)).alias("high"))
    pairs = work.keep(search(open_windows, True, positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = pairs.where("positive_score >= 0").select(
        "*", F.expr(f"({low}L * positive_score + 99L) div 100L").alias("low"), F.expr(f"{high}L * positive_score div 100L").alias("high")).join(chosen, "anchor_id")
    return search(windows, False, negatives).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                                    F.col("score").alias("negative_score"))
