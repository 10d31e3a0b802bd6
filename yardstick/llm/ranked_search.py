"""Ranked search for the documents that share the rarest words with an item.

Terms and documents span a grid whose cells hold a term's impact on a document. Each block of documents keeps its part of the
grid as a k²-treap: a quadtree without its empty quarters, in which every cell knows the greatest impact below it. A search
follows the rows of all terms of an item at once. It halves the range of documents with the highest sum of impacts first, so a
document is reached before any that scores less, and ranges that can't reach the best scores found are never opened.
"""

import re
from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.llm.settled import settle

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK_DOCUMENTS = 8192
TEXTS_AT_ONCE = 256
#: Items are searched in groups of about this many; the documents are read again for each group.
ITEMS_AT_ONCE = 4096
#: How many cells a search opens at once.
CELLS_AT_ONCE = 1 << 14
CHILDREN_BEFORE = np.array([[(mask & ((1 << part) - 1)).bit_count() for part in range(4)] for mask in range(16)])


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order, in UTF-8: runs of digits, letters and characters beyond ASCII; only A-Z change case."""
    return TERM.findall((text or "").encode().lower())


class Item(NamedTuple):
    item_id: int
    rows: np.ndarray
    weights: np.ndarray


class K2Treap:
    """The cells of a grid by ``rows``, ``columns`` and ``impacts``, each cell once.

    All levels lie in one numbering behind the empty cell 0: the whole grid is cell 1, the single cells come last. A cell's
    quarters that hold anything follow each other from ``first``; ``mask`` has a bit for each of them.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = max(int(rows.max()), int(columns.max()), 1).bit_length()
        codes = _spread(rows) << 1 | _spread(columns)
        order = np.argsort(codes)
        codes, impacts = codes[order], impacts[order]
        levels = [(np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64), impacts)]
        for _ in range(self.height):
            starts = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            mask = np.bitwise_or.reduceat(1 << (codes & 3), starts)
            levels.append((starts, mask, np.maximum.reduceat(levels[-1][2], starts)))
            codes = codes[starts] >> 2
        levels.append((np.zeros(1, np.int64),) * 3)
        levels.reverse()
        ends = np.cumsum([len(level[0]) for level in levels])
        self.first = np.concatenate([first + end for (first, _, _), end in zip(levels, ends)])
        self.mask, self.best = (np.concatenate([level[i] for level in levels]) for i in (1, 2))

    def quarter(self, cells: np.ndarray, part: np.ndarray) -> np.ndarray:
        """One quarter of each cell (0 to 3: by row, then column); 0 where it is empty."""
        mask = self.mask[cells]
        return np.where(mask >> part & 1, self.first[cells] + CHILDREN_BEFORE[mask, part], 0)

    def highest(self, rows: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns of highest weighted sums over ``rows``, and the sums, if above 0; equal sums by column."""
        heights, starts = np.array([self.height]), np.zeros(1, np.int64)
        cells = np.ones((1, len(rows)), np.int64)
        bounds = self.best[cells] @ weights
        columns, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        width = max(1, CELLS_AT_ONCE // max(len(rows), 1))
        while True:
            wanted = bounds > 0
            if len(scores) == k:
                wanted &= (bounds > scores[-1]) | (bounds == scores[-1]) & (starts < columns[-1])
            heights, starts, cells, bounds = heights[wanted], starts[wanted], cells[wanted], bounds[wanted]
            if not len(bounds):
                return columns, scores
            opened = np.zeros(len(bounds), bool)
            opened[np.argpartition(-bounds, width)[:width] if len(bounds) > width else slice(None)] = True
            height = heights[opened] - 1
            row = (rows[None, :] >> height[:, None] & 1) << 1
            halves = np.concatenate([self.quarter(cells[opened], row), self.quarter(cells[opened], row + 1)])
            begun = np.concatenate([starts[opened], starts[opened] + (1 << height)])
            reached, height = self.best[halves] @ weights, np.concatenate([height, height])
            single = (height == 0) & (reached > 0)
            if single.any():
                columns, scores = np.concatenate([columns, begun[single]]), np.concatenate([scores, reached[single]])
                best = np.lexsort((columns, -scores))[:k]
                columns, scores = columns[best], scores[best]
            heights, starts, cells, bounds = (
                np.concatenate([old[~opened], new[height > 0]])
                for old, new in ((heights, height), (starts, begun), (cells, halves), (bounds, reached)))


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2**31, each followed by a free one."""
    spread = numbers.astype(np.int64)
    for shift, kept in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        spread = (spread | spread << shift) & kept
    return spread


def _counted(docs: DataFrame, rows: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, n (its terms), and which ``rows`` it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                lengths, ends, held = [], [0], []
                for text in part.column(1).cast(pa.binary()).to_pylist():
                    found = TERM.findall(text.lower())
                    lengths.append(len(found))
                    held += [rows[term] for term in found if term in rows]
                    ends.append(len(held))
                owners = np.repeat(np.arange(len(lengths)), np.diff(ends))
                cells, counts = np.unique(owners * len(rows) + np.array(held, np.int64), return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(len(lengths) + 1) * len(rows)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(cells % max(len(rows), 1), pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["doc_id", "n", "rows", "counts"])

    return docs.mapInArrow(count, "doc_id long, n long, rows array<int>, counts array<long>")


def _holding(counted: DataFrame, n_rows: int) -> np.ndarray:
    """How many documents hold each row's term."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_rows, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total), pa.int32()), pa.array(total[total > 0])], ["row", "n"])

    found = np.zeros(n_rows, np.int64)
    for row in counted.select("rows").mapInArrow(add, "row int, n long").groupBy("row").agg(F.sum("n").alias("n")).collect():
        found[row.row] = row.n
    return found


def _searched(counted: DataFrame, items: list[Item], documents: int, all_terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of each block for each of ``items``."""

    def search_block(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by("doc_id").combine_chunks()
        held = table["rows"].combine_chunks()
        sizes = np.diff(held.offsets.to_numpy())
        lengths = np.repeat(table["n"].to_numpy(), sizes)
        counts = table["counts"].combine_chunks().flatten().to_numpy()
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * (10 + 90 * lengths * documents // all_terms))
        grid = K2Treap(held.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes), impacts)
        found = [(number, *grid.highest(item.rows, item.weights, k)) for number, item in enumerate(items)]
        columns = np.concatenate([columns for _, columns, _ in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([number for number, *_ in found], [len(scores) for *_, scores in found]), pa.int32()),
             pa.array(np.repeat([item.item_id for item in items], [len(scores) for *_, scores in found]), pa.int64()),
             table["doc_id"].combine_chunks().take(pa.array(columns)), pa.array(np.concatenate([scores for *_, scores in found]))],
            ["item", "item_id", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                waiting.append(batch.slice(at, BLOCK_DOCUMENTS))
                size += waiting[-1].num_rows
                if size >= BLOCK_DOCUMENTS:
                    yield search_block(pa.Table.from_batches(waiting))
                    waiting, size = [], 0
        if waiting:
            yield search_block(pa.Table.from_batches(waiting))

    return counted.where(F.size("rows") > 0).mapInArrow(search, "item int, item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) with the highest scores above 0 for each of ``items`` (item_id, text).

    A term that few documents hold weighs more: ``floor(1000 * ln((2N + 2) / (2df + 1)))``, with N documents that have terms.
    Its impact grows with its count in the document and falls with the document's length. Returns item_id, rank (from 1), doc_id
    and score; equal scores come by doc_id. Both ids are whole numbers; rows without an id take no part, and a null text has no
    terms. Each row of a repeated document or item counts for itself. Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    groups = max(1, -(-items.count() // ITEMS_AT_ONCE))
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))
    ranked = [_ranked(docs, items.where(group == number).collect(), k) for number in range(groups)]
    result = ranked[0]
    for more in ranked[1:]:
        result = result.union(more)
    return result


def _ranked(docs: DataFrame, items: list, k: int) -> DataFrame:
    wanted = [(row.item_id, sorted(set(terms(row.text)))) for row in items]
    rows = {term: number for number, term in enumerate(sorted({term for _, own in wanted for term in own}))}
    counted = settle(_counted(docs, rows), "term-counts")
    documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(n) + 1))) for n in _holding(counted, len(rows))], np.int64)
    numbers = [(item_id, np.array([rows[term] for term in own], np.int64)) for item_id, own in wanted]
    found = _searched(counted, [Item(item_id, own, weights[own]) for item_id, own in numbers], documents, all_terms, k)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
