"""A corpus of token ids in binary files, each id in as few bits as the vocabulary needs.

A file is self-contained:

- 64 bytes of ASCII: ``TOKENBITS1``, then bits per id, task, file within the task, documents and ids, each right-aligned
  in the widths of ``HEADER``; the last byte is a line break;
- the documents' ids (int64), a byte per document that is 1 where that id is null, and the place of each document's
  first id in the file (uint64, one more entry than documents), all little-endian;
- the ids, lowest bit first, in blocks of 1,024. Block ``b`` starts ``b * 128 * bits`` bytes in, so that a reader finds
  any id by arithmetic and unpacks whole blocks with numpy;
- a line break, which the writer adds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstick.llm.encoding import encoder, vocabulary_size

MAGIC = b"TOKENBITS1"
HEADER = "%10s%3d%10d%10d%12d%18d\n"
BLOCK = 1024
FILE_IDS = 4_000_000
TEXTS_AT_ONCE = 256


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest first, filled up with zeros to whole blocks."""
    filled = np.zeros(-(-len(ids) // BLOCK) * BLOCK, dtype="<u4")
    filled[:len(ids)] = ids
    if bits == 16:
        return filled.astype("<u2").tobytes()
    return b"".join(
        np.packbits(np.unpackbits(part.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits],
                    bitorder="little").tobytes()
        for part in np.split(filled, range(64 * BLOCK, len(filled), 64 * BLOCK)))


def unpack_bits(packed: memoryview | bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a packed part, reading only the blocks that hold them."""
    first = start // BLOCK
    size = BLOCK * bits // 8
    part = np.frombuffer(packed, np.uint8, (-(-stop // BLOCK) - first) * size, first * size)
    if bits == 16:
        ids = part.view("<u2").astype("<u4")
    else:
        wide = np.zeros((len(part) * 8 // bits, 32), np.uint8)
        wide[:, :bits] = np.unpackbits(part, bitorder="little").reshape(-1, bits)
        ids = np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()
    return ids[start - first * BLOCK:stop - first * BLOCK]


def _file(doc_ids: list, ids: list[bytes], bits: int, task: int, number: int) -> bytes:
    starts = np.cumsum([0, *map(len, ids)], dtype="<u8") // 4
    known = np.array([0 if x is None else x for x in doc_ids], dtype="<i8")
    head = HEADER % (MAGIC.decode(), bits, task, number, len(ids), int(starts[-1]))
    return b"".join([head.encode(), known.tobytes(), bytes(x is None for x in doc_ids), starts.tobytes(),
                     pack_bits(np.frombuffer(b"".join(ids), "<u4"), bits)])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) into files below ``folder``, in ascending order of doc_id, nulls first.

    Task and file numbers in the headers give the files' order. Each document ends with ``end_id``; a null text counts as
    empty and a repeated row as another document. Spark's own writer commits the files, so a task that is run again
    leaves no second copy, and any storage that Spark can write to will do.
    """
    bits = max(1, (max(vocabulary_size(tokenizer) - 1, end_id)).bit_length())
    end = end_id.to_bytes(4, "little")
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        task, number, size, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                new = [own + end for own in encode(batch.column(1)[at:at + TEXTS_AT_ONCE].to_pylist())]
                doc_ids += batch.column(0)[at:at + TEXTS_AT_ONCE].to_pylist()
                ids += new
                size += sum(map(len, new)) // 4
                if size >= FILE_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([_file(doc_ids, ids, bits, task, number)])], ["content"])
                    number, size, doc_ids, ids = number + 1, 0, [], []
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([_file(doc_ids, ids, bits, task, number)])], ["content"])

    (ordered.mapInArrow(pack, "content binary").select(F.col("content").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: task and number of its file, doc_id, place (ids before it in the file), n_tokens and ids."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                view = memoryview(content.as_buffer())
                bits, task, number, n, _ = _head(bytes(view[:64]))
                doc_ids = np.frombuffer(view, "<i8", n, 64)
                missing = np.frombuffer(view, np.uint8, n, 64 + 8 * n).astype(bool)
                starts = np.frombuffer(view, "<u8", n + 1, 64 + 9 * n).astype(np.int64)
                packed = view[64 + 9 * n + 8 * (n + 1):]
                for at in range(0, n, BLOCK):
                    to = min(n, at + BLOCK)
                    first = int(starts[at])
                    ids = unpack_bits(packed, bits, first, int(starts[to]))
                    cuts = (starts[at:to + 1] - first).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([task] * (to - at), pa.int32()), pa.array([number] * (to - at), pa.int32()),
                         pa.array(doc_ids[at:to], mask=missing[at:to]), pa.array(starts[at:to]),
                         pa.array(np.diff(starts[at:to + 1])),
                         pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                        ["task", "number", "doc_id", "place", "n_tokens", "ids"])

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(
        unpack, "task int, number int, doc_id long, place long, n_tokens long, ids binary")


def _head(head: bytes) -> tuple[int, ...]:
    if not head.startswith(MAGIC):
        raise ValueError("not a file of packed token ids")
    return tuple(int(head[a:b]) for a, b in ((10, 13), (13, 23), (23, 33), (33, 45), (45, 63)))


def with_starts(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    """Replace task, number and place in rows of ``read_token_files`` by start: the ids of all documents before.

    The files' headers give their numbers of ids; that table has one row per file.
    """
    head = F.substring("content", 1, 64).cast("string")
    files = (spark.read.format("binaryFile").load(folder)
             .select(F.substring(head, 14, 10).cast("int").alias("task"), F.substring(head, 24, 10).cast("int").alias("number"),
                     F.substring(head, 46, 18).cast("long").alias("n_ids")))
    earlier = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("task", "number", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return (documents.join(files, ["task", "number"])
            .withColumn("start", F.col("before") + F.col("place")).drop("task", "number", "place", "before"))
