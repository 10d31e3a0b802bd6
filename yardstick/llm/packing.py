"""Packing documents into training sequences of a fixed number of tokens.

Documents are encoded, cut only where they exceed a sequence, and the pieces are placed by length alone. There are no
more lengths than a sequence has tokens, so the placement is planned on the count of pieces per length: the plan has at
most a few thousand entries at any corpus size. Spark then numbers the pieces of each length and looks up their places.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.llm.encoding import encoder
from yardstick.llm.settled import settle

CAPACITY = 1024
END_ID = 2
TEXTS_AT_ONCE = 256


class Run(NamedTuple):
    """``count`` pieces of one length, from number ``first`` on, laid ``each`` to a sequence from ``sequence`` on."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Place ``counts[length]`` pieces of each length into as few sequences as best fit finds.

    Pieces above a third of the capacity go first, longest first, each with the longest other such piece that still
    fits; a sequence holds two of them at most. Shorter pieces, longest first, then go to the smallest gap that takes
    them, and open a sequence only when there is none. Equal pieces and equal gaps are handled together.
    """
    left = {length: n for length, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    runs: list[Run] = []
    gaps: list[int] = []
    open_at: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def place(length: int, count: int, each: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, placed[length], count, each, sequence, offset))
        placed[length] += count
        left[length] -= count

    def leave(gap: int, sequence: int, n: int) -> None:
        if n and gap:
            if gap not in open_at:
                insort(gaps, gap)
                open_at[gap] = []
            open_at[gap].append((sequence, n))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((p for p in large if p <= min(length, capacity - length) and left[p] > (p == length)), 0)
            n = left[length] if not partner else left[length] // 2 if partner == length else min(left[length], left[partner])
            place(length, n, 1, sequences, 0)
            if partner:
                place(partner, n, 1, sequences, length)
            leave(capacity - length - partner, sequences, n)
            sequences += n

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = gaps[at]
            sequence, n = open_at[gap].pop()
            if not open_at[gap]:
                del open_at[gap], gaps[at]
            each = min(gap // length, left[length])
            filled = min(n, left[length] // each)
            place(length, filled * each, each, sequence, capacity - gap)
            leave(gap - each * length, sequence, filled)
            leave(gap, sequence + filled, n - filled)
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut what exceeds a sequence.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the document before it), length, ids (little-endian
    unsigned 32-bit), and block and place, which number the pieces of equal length within a task. Each document ends with
    ``end_id``. Of a document longer than ``capacity``, only the first piece is shorter. A null text counts as empty, a
    repeated row as another document, and other columns are ignored.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        seen = [0] * (capacity + 1)
        block = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.column(1)[at:at + TEXTS_AT_ONCE].to_pylist()
                rows, pieces, starts, lengths, ids, places = [], [], [], [], [], []
                for row, own in enumerate(encode(texts), at):
                    own += end
                    n = len(own) // 4
                    start = 0
                    for piece in range(-(-n // capacity)):
                        stop = n if n <= capacity else (n - 1) % capacity + 1 + piece * capacity
                        length = stop - start
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(length)
                        ids.append(own[4 * start:4 * stop])
                        places.append(seen[length])
                        seen[length] += 1
                        start = stop
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([block] * len(rows), pa.int32()), pa.array(places, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids", "block", "place"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, block int, place long")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``token_pieces`` (already settled, so that block and place stay as they are) its sequence.

    Adds sequence_id and offset and drops block and place; all other columns pass through. The pieces of a sequence
    follow each other from offset 0 without gaps. A table without rows gives none.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(
        plan_sequences(totals, capacity),
        "length long, first_number long, count long, each long, first_sequence long, first_offset long")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place")
    since = F.col("number") - F.col("first_number")
    numbered = pieces.join(blocks, ["length", "block"]).withColumn("number", number)
    runs = runs.withColumnRenamed("length", "run_length")
    placed = numbered.join(
        F.broadcast(runs),
        (F.col("length") == F.col("run_length")) & (since >= 0) & (since < F.col("count")))
    kept = [name for name in pieces.columns if name not in ("block", "place")]
    return placed.select(
        *kept,
        (F.col("first_sequence") + F.expr("(number - first_number) div each")).alias("sequence_id"),
        (F.col("first_offset") + since % F.col("each") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode and pack ``docs``: one row per piece with its ids, sequence_id and offset."""
    return pack_pieces(settle(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces"), capacity)
