"""Hard negatives: vectors of another label that score nearly as high with an anchor as its own kind does.

Each vector's angles to a few reference directions are stored once. How far an anchor and another vector differ in their angle
to a direction is the least angle between them, and the sum of both is the greatest. The cosines of the two, multiplied by the
norms, bound their score from both sides, with room for rounding. Scores count only within windows just below those of the
anchor's positives, so only vectors whose bounds overlap a window are scored, in whole numbers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.llm.settled import settle

DIRECTIONS = 32
#: A group of anchors meets a group of vectors in one task; both hold about this many components.
COMPONENTS_PER_GROUP = 1 << 19
FIRST_SCORED = 64
#: Room for rounding in the bounds of a score, as a share of the product of both norms.
SLACK = 1e-6


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros; as doubles if their products stay exact."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix if float(np.abs(matrix).max(initial=0))**2 * width >= 2**52 else matrix.astype(np.float64)


def _angles(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1)[:, None], -1, 1))


def _scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    kind = np.result_type(vectors, anchor) if vectors.dtype == anchor.dtype else np.int64
    return (vectors.astype(kind, copy=False) @ anchor.astype(kind)).astype(np.int64)


class Stored:
    """One group of vectors, by ascending id."""

    def __init__(self, table: pa.Table, width: int):
        table = table.sort_by("vec_id")
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vectors, self.norms = _matrix(table["vector"], width), table["norm"].to_numpy()
        self.angles = table["angles"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).T.copy()

    def bounds(self, norm: float, angles: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each vector ``among`` the group may have with an anchor."""
        nearest, furthest = np.zeros(len(among)), np.full(len(among), np.pi)
        for own, angle in zip(self.angles, angles):
            own = own[among]
            np.maximum(nearest, np.abs(own - angle), out=nearest)
            np.minimum(furthest, np.minimum(own + angle, 2 * np.pi - own - angle), out=furthest)
        reach = self.norms[among] * norm
        slack = SLACK * reach + 1
        return np.cos(furthest) * reach - slack, np.cos(nearest) * reach + slack

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((rows, -scores))[:k]
        return self.ids[rows[order]], scores[order]


def _anchors(table: pa.Table, width: int) -> Iterator[tuple]:
    return zip(table["vec_id"].to_pylist(), table["label"].to_pylist(), _matrix(table["vector"], width), table["norm"].to_pylist(),
               table["angles"].combine_chunks().flatten().to_numpy().reshape(len(table), -1),
               table["positives"].to_pylist() if "positives" in table.column_names else [None] * len(table))


def _positives(anchors: pa.Table, table: pa.Table, width: int, k: int) -> Iterator[tuple]:
    """The ``k`` best vectors of the group that share each anchor's label."""
    stored = Stored(table, width)
    for anchor_id, label, anchor, norm, angles, _ in _anchors(anchors, width):
        same = np.flatnonzero((stored.labels == label) & (stored.ids != anchor_id))
        greatest = stored.bounds(norm, angles, same)[1]
        first = np.argsort(-greatest)[:max(FIRST_SCORED, k)]
        least = np.sort(_scores(stored.vectors[same[first]], anchor))[-k:].min(initial=np.iinfo(np.int64).max)
        open_rows = same[greatest >= least] if len(same) > len(first) else same
        ids, scores = stored.best(open_rows, _scores(stored.vectors[open_rows], anchor), k)
        yield from ((anchor_id, int(i), int(score)) for i, score in zip(ids, scores))


def _negatives(anchors: pa.Table, table: pa.Table, width: int, k: int, least: int, most: int) -> Iterator[tuple]:
    """For each positive of each anchor, the ``k`` best vectors of the group with another label within its window."""
    stored = Stored(table, width)
    for anchor_id, label, anchor, norm, angles, positives in _anchors(anchors, width):
        other = np.flatnonzero(stored.labels != label)
        lowest, greatest = stored.bounds(norm, angles, other)
        windows = [(-(-least * own["score"] // 100), most * own["score"] // 100) for own in positives]
        overlap = np.zeros(len(other), bool)
        for low, high in windows:
            if low <= high:
                overlap |= (greatest >= low) & (lowest <= high)
        rows = other[overlap]
        scores = _scores(stored.vectors[rows], anchor)
        for own, (low, high) in zip(positives, windows):
            within = (scores >= low) & (scores <= high)
            for negative_id, score in zip(*stored.best(rows[within], scores[within], k)):
                yield anchor_id, own["vec_id"], own["score"], int(negative_id), int(score)


def hard_negatives(vectors: DataFrame, anchors: Column | str, positives: int = 5, negatives: int = 5, least: int = 80,
                   most: int = 100) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score ``least`` to ``most`` percent of it.

    ``vectors`` has vec_id, vector (an array of whole numbers) and label; ``anchors`` is a condition on vec_id. The score of two
    vectors is their inner product, higher ones come first and equal ones by vec_id. Positives share the anchor's label, negatives
    have another one. Rows with a null in any of the three columns take no part; of rows with the same vec_id only the smallest
    does. Shorter vectors count as filled up with zeros. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; a positive without negatives has no row.
    """
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>").alias("vector")).dropna()
    rows = settle(whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*"), "labelled-vectors")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, 1)
    drawn = rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("vector"), "vec_id").limit(DIRECTIONS).select("vector").toArrow()
    directions = _matrix(drawn["vector"], width).astype(np.float64)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("vector"), width).astype(np.float64)
            norms = np.linalg.norm(own, axis=1)
            yield batch.append_column("norm", pa.array(norms)).append_column("angles", pa.array(list(_angles(own, norms, directions)), pa.list_(pa.float64())))

    stored = settle(rows.mapInArrow(describe, "vec_id long, label long, vector array<long>, norm double, angles array<double>"), "vector-angles")
    chosen = stored.where(anchors)
    per_group = max(1, COMPONENTS_PER_GROUP // width)
    groups, anchor_groups = max(1, -(-n // per_group)), max(1, -(-chosen.count() // per_group))
    keys = ["anchor_group", "vector_group"]

    def dealt(side: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def met(own: DataFrame, search, names: list[str]) -> DataFrame:
        """``search`` over every pair of a group of anchors and a group of vectors."""

        def found(left: pa.Table, right: pa.Table) -> pa.Table:
            found_rows = list(search(left, right)) if len(left) and len(right) else []
            return pa.table({name: pa.array([row[i] for row in found_rows], pa.int64()) for i, name in enumerate(names)})

        return (dealt(own, "anchor_group", anchor_groups, "vector_group", groups).groupBy(*keys)
                .cogroup(dealt(stored, "vector_group", groups, "anchor_group", anchor_groups).groupBy(*keys))
                .applyInArrow(found, ", ".join(f"{name} long" for name in names)))

    def ranked(found: DataFrame, by: list[str], score: str, vec_id: str, k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), vec_id))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    same = met(chosen, lambda left, right: _positives(left, right, width, positives), ["anchor_id", "vec_id", "score"])
    same = (ranked(same, ["anchor_id"], "score", "vec_id", positives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    with_windows = settle(chosen.join(same, chosen["vec_id"] == same["anchor_id"]).drop("anchor_id"), "anchors")
    other = met(with_windows, lambda left, right: _negatives(left, right, width, negatives, least, most),
                ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return ranked(other, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
