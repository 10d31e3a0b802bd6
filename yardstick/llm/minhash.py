"""Near-duplicate documents: SuperMinHash signatures, bands, verified links and their connected groups."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.llm.components import connected_components
from yardstick.llm.settled import settle
from yardstick.llm.shingles import common, mix, shingle_set

#: With 32 bands of 4 values, two documents of similarity 0.75 share no band once in 190,000 pairs.
BANDS = 32
BAND_VALUES = 4
#: Linked are documents whose sets share at least so many hundredths of their union.
PERCENT = 75
STEP = 4096
SKETCH_BITS = 512
#: How many of a bucket's nodes all others are compared with at first.
HUBS = 6


def super_minhash(elements: np.ndarray, values: int = BANDS * BAND_VALUES) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes.

    Each element deals the signature's places out in an order of its own; what it bids at the place it reaches in step j
    lies between j and j + 1, and each place keeps its lowest bid. Once no place stands above j, later steps can't lower
    any, and the element stops; in a set much larger than the signature that is after one or two steps.
    """
    signature = np.full(values, np.inf)
    for at in range(0, len(elements), STEP):
        own = elements[at:at + STEP]
        rows = np.arange(len(own))
        order = None
        for j in range(values):
            drawn = mix(own + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
            pick = j + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(values - j) >> np.uint64(32)).astype(np.int64)
            place = pick
            if j or len(own) < 8 * values:
                if order is None:
                    order = np.tile(np.arange(values, dtype=np.int16), (len(own), 1))
                    if j:
                        order[rows, first] = 0
                place = order[rows, pick].astype(np.int64)
                order[rows, pick] = order[:, j]
            else:
                first = pick
            np.minimum.at(signature, place, j + (drawn >> np.uint64(32)).astype(np.float64) / 2**32)
            if signature.max() < j + 1:
                break
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature, different for equal values in another band."""
    parts = np.ascontiguousarray(signature).view(np.uint64).reshape(BANDS, BAND_VALUES)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, i])
    return keys.view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` bits, whether an odd number of shingles falls on it.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _possible(a: str, b: str) -> Column:
    """Whether two sets may be similar enough, by their sizes and sketches; never false for sets that are."""
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    both = size_a + size_b
    differ = both - 2 * F.ceil(both * PERCENT / (100 + PERCENT) - 1e-9)
    apart = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return (F.abs(size_a - size_b) <= differ) & (apart <= differ)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, bands, sketches = [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            prints.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            bands.append(band_keys(super_minhash(shingles)) if len(shingles) else None)
            sketches.append(parity_sketch(shingles))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
             pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "print", "bands", "sketch"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, own = None, None
    for batch in batches:
        linked = []
        for a, text, other in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
            if a != last:
                last, own = a, shingle_set(text.as_py())
            others = shingle_set(other.as_py())
            shared = common(own, others)
            linked.append(100 * shared >= PERCENT * (len(own) + len(others) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Returns a row per document: doc_id, text_hash (xxhash64 of its text), n_shingles, group (a number per connected group,
    null without words) and component_id, the group's smallest doc_id. Documents with equal sets are one node from the
    start, so copies cost nothing further. In each band's bucket every node is checked against the ``HUBS`` smallest
    ones. Where the nodes of a bucket still lie in several groups, all pairs between these that sizes and sketches allow are
    checked too, so that no link that a band shows is missed. Every link is confirmed on whole texts. A null text counts as empty; documents without words are
    linked with nothing. Of repeated ids each row is a document; a group whose ids are all null has a null component_id.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = settle(docs.mapInArrow(
        _signed, f"doc_id {kind}, text_hash long, n_shingles long, print binary, bands array<long>, sketch array<long>"),
        "signatures")
    sets = settle(
        signed.where("print is not null").groupBy("print")
        .agg(F.min("doc_id").alias("first_id"), F.min(F.struct("text_hash", "doc_id")).alias("sample"), F.any_value("bands").alias("bands"),
             F.any_value("sketch").alias("sketch"), F.any_value("n_shingles").alias("n_shingles"))
        .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    in_bands = sets.select("node", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = settle(in_bands.join(shared.select("band"), "band").join(sets.select("node", "n_shingles", "sketch"), "node"), "buckets")
    order = F.row_number().over(Window.partitionBy("band").orderBy("node"))
    hubs = buckets.withColumn("order", order).where(F.col("order") <= HUBS)

    texts = settle(_texts(docs, sets.join(buckets.select("node").distinct(), "node")), "texts")
    near = (buckets.alias("b").join(hubs.alias("a"), (F.col("a.band") == F.col("b.band")) & (F.col("a.node") < F.col("b.node")) & _possible("a", "b"))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    near = settle(near, "pairs")
    links = settle(_links(near, texts), "links")
    groups = connected_components(links)
    members = settle(buckets.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "buckets")
    split = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    members = members.join(split.select("band"), "band")
    across = (members.alias("a").join(members.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.root") < F.col("b.root")) & _possible("a", "b"))
              .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
              .join(near, ["a", "b"], "left_anti"))
    more = settle(_links(across, texts), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = sets.join(groups, "node", "left").select("print", "first_id", F.coalesce("root", "node").alias("group"))
    named = settle(named, "groups")
    ids = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = named.join(ids, "group").select("print", "group", "component_id")
    return signed.join(named, "print", "left").select(
        "doc_id", "text_hash", "n_shingles", "group",
        F.when(F.col("print").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """A text for each node: that of one of its documents. Rows that repeat both id and text give it once."""
    nodes = nodes.select("node", F.xxhash64("sample.text_hash", "sample.doc_id").alias("of"),
                         F.col("sample.text_hash").alias("sample_hash"), F.col("sample.doc_id").alias("sample_id"))
    # Joined by one plain column, the rows are in place for the grouping too.
    found = docs.withColumn("of", F.xxhash64("text_hash", "doc_id")).join(nodes, "of").where(
        (F.col("text_hash") == F.col("sample_hash")) & F.col("doc_id").eqNullSafe(F.col("sample_id")))
    return found.groupBy("of", "node").agg(F.any_value("text").alias("text")).select("node", "text")


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar enough."""
    with_b = pairs.join(texts.toDF("b", "text_b"), "b")
    return with_b.join(texts.toDF("a", "text_a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(
        _confirmed, "a long, b long")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any other columns) without near duplicates: of each group, the smallest doc_id.

    Documents without words all stay. Of rows that repeat both id and text one stays.
    """
    found = near_duplicates(docs)
    first = found.where("group is not null").groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept")).select("kept.doc_id", "kept.text_hash")
    kept = first.union(found.where("group is null").select("doc_id", "text_hash")).distinct().toDF("kept_id", "kept_hash")
    keyed = docs.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    return (keyed.join(kept, (F.col("text_hash") == F.col("kept_hash")) & F.col("doc_id").eqNullSafe(F.col("kept_id")))
            .dropDuplicates(["doc_id", "text_hash"]).select(*docs.columns))
