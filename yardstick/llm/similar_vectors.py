"""Near-duplicate vectors, found through the order in which reference points lie around them.

Vectors that are close see the same pivots nearby, in nearly the same order. Each vector is described by its nearest pivots in
their order. Inverted lists hold the vectors that share two pivots near the front, and vectors that meet in several lists are
compared in the first one alone. As there is a list for each two pivots, lists keep their length while the number of pivots grows
with the square root of the number of vectors, and the work with the number itself.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from yardstick.llm.components import connected_components
from yardstick.llm.settled import settle

LEAST_COSINE = 0.98
#: Two pivots share a list if their places in a vector's order, from 0, add up to at most this. Of vectors with a cosine of 0.98 in
#: 64 dimensions, more than 99 in 100 share one, with 128 pivots as with 8,192.
PLACES = 6
LISTS = [(i, j) for j in range(PLACES + 1) for i in range(j) if i + j <= PLACES]
#: There are enough pivots for lists of about this many vectors.
LIST_LENGTH = 256
LEAST_PIVOTS = 16
#: Pivots are chosen among at least this many vectors and four times their own number, or up to twice as many, and lie further apart
#: than this cosine. Otherwise a large group of near copies would supply many of them, and its members would see different ones nearby.
SAMPLE = 2048
PIVOT_COSINE = 0.9
#: Longer inverted lists are split into parts of about this many vectors, and each pair of parts is a group of its own.
PART = 1000


def usable(vector: str = "embedding") -> F.col:
    """Whether a vector has components, all of them finite, and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def spread_pivots(vectors: np.ndarray, most: int) -> np.ndarray:
    """The first of the unit vectors that aren't close to an earlier one of them, up to ``most``."""
    chosen, free = [], np.ones(len(vectors), bool)
    while free.any() and len(chosen) < most:
        chosen.append(int(free.argmax()))
        free &= vectors @ vectors[chosen[-1]] < PIVOT_COSINE
        free[chosen[-1]] = False
    return vectors[chosen]


def list_keys(vector: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The lists a vector stands in, each told by its two pivots."""
    likeness = pivots @ vector
    near = np.argpartition(-likeness, PLACES)[:PLACES + 1] if len(pivots) > PLACES + 1 else np.arange(len(pivots))
    near = near[np.argsort(-likeness[near], kind="stable")]
    pairs = [(near[i], near[j]) for i, j in LISTS if j < len(near)] or [(0, 0)]
    return np.array([min(pair) * len(pivots) + max(pair) for pair in pairs], np.int64)


def _compared(key: tuple, table: pa.Table) -> pa.Table:
    """In one group of an inverted list: how many vectors each one links with, and the smallest one it is joined to."""
    of_list, one, other = (key[i].as_py() for i in (2, 3, 4))
    vectors = unit(np.stack(table["embedding"].to_numpy()).astype(np.float64))
    order = np.argsort(table["node"].to_numpy())
    parts, nodes, copies = (table[name].to_numpy()[order] for name in ("part", "node", "copies"))
    vectors = vectors[order]
    linked = vectors @ vectors.T >= LEAST_COSINE
    linked &= parts[:, None] + parts[None, :] == one + other
    if one != other:
        linked &= parts[:, None] != parts[None, :]
    np.fill_diagonal(linked, False)
    found = np.flatnonzero(linked.any(axis=1))
    linked, nodes, copies = linked[np.ix_(found, found)], nodes[found], copies[found]
    if len(found):
        lists = np.sort(np.stack(table["lists"].to_numpy())[order][found], axis=1)
        earlier = lists[:, (lists < of_list).any(axis=0)]
        for i in range(earlier.shape[1]):
            own = np.where(earlier[:, i] < of_list, earlier[:, i], -1)[:, None]
            for j in range(earlier.shape[1]):
                linked &= own != earlier[None, :, j]
    least = np.arange(len(found))
    while len(found):
        lower = np.minimum(least, np.where(linked, least[None, :], len(found)).min(axis=1))
        if (lower == least).all():
            break
        least = lower[lower]
    left = linked.any(axis=1)
    return pa.table({"node": nodes[left], "joined": nodes[least][left], "links": (linked @ copies)[left]})


def _pivots(nodes: DataFrame, n_nodes: int, most: int) -> np.ndarray:
    """Up to ``most`` pivots from a sample of ``nodes``, all of the most common length there."""
    drawn = F.xxhash64("embedding", "label")
    every = max(n_nodes // max(SAMPLE, 4 * most), 1)
    sample = nodes.where(F.pmod(drawn, F.lit(every)) == 0).select(drawn.alias("drawn"), "embedding").toArrow().sort_by("drawn")
    vectors = sample["embedding"].to_numpy()
    if not len(vectors):
        return np.zeros((0, 0))
    lengths = np.array([len(vector) for vector in vectors])
    return spread_pivots(unit(np.stack(vectors[lengths == np.bincount(lengths).argmax()]).astype(np.float64)), most)


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding, label) of equal label whose cosine is at least ``LEAST_COSINE``.

    Returns vec_id, n_links (other vectors linked directly) and component_id (the smallest vec_id that links reach, its own
    included), a row per vector. Vectors that are null or zero or hold components that are null or not finite, and vectors
    without a label, link with nothing. Equal vectors are one node with a count, so copies are never paired. The pivots
    come from a sample drawn by a hash; every vector is indexed.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    usable_rows = vectors.where(usable() & F.col("label").isNotNull())
    nodes = settle(usable_rows.groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
                   .withColumn("node", F.monotonically_increasing_id()), "vectors")
    counts = nodes.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    most = max(LEAST_PIVOTS, math.isqrt(2 * len(LISTS) * (counts[0] or 0) // LIST_LENGTH))
    pivots = _pivots(nodes, counts[1] or 0, most)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for vector in batch.column("embedding").to_numpy(zero_copy_only=False):
                # Vectors of another length see the pivots cut short or repeated.
                seen = pivots if len(vector) == pivots.shape[1] else pivots[:, np.arange(len(vector)) % pivots.shape[1]]
                lists.append(list_keys(vector.astype(np.float64), seen))
            yield batch.append_column("lists", pa.array(lists, pa.list_(pa.int64())))

    schema = StructType(nodes.schema.fields + [StructField("lists", ArrayType(LongType()))])
    lists = nodes.mapInArrow(listed, schema).withColumn("width", F.size("embedding")).withColumn("list", F.explode("lists"))
    sizes = (lists.groupBy("label", "width", "list").agg(F.count("*").alias("n")).where("n > 1")
             .select("label", "width", "list", F.ceil(F.col("n") / PART).cast("int").alias("parts")))
    groups = (lists.join(sizes, ["label", "width", "list"])
              .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("label", "width", "list", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"),
                      "part", "node", "copies", "lists", "embedding"))
    found = settle(groups.groupBy("label", "width", "list", "one", "other")
                   .applyInArrow(_compared, "node long, joined long, links long"), "vector-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    named = (nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    named = settle(named.select("label", "embedding", "first_id", "root", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-groups")
    named = named.join(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    rows = vectors.join(named, ["label", "embedding"], "left")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
