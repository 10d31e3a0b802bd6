"""Removing lines that repeat across a corpus, exactly or nearly, by an exact set-similarity join.

A line is its set of words. Two sets with a Jaccard similarity of ``SIMILARITY`` must share a word among the few rarest of
each, so only those words (the prefix) are indexed. Sizes, the words' places in the prefixes and a parity sketch rule out
most other pairs without error; what is left is verified on the lines themselves.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardstick.llm.settled import settle, settled_for_now
from yardstick.llm.shingles import hashed_words, mix, word_hashes

SIMILARITY = 0.8
#: Words are counted in so many buckets of their hashes; the fuller its bucket, the later a word comes in the order of rarity.
BUCKETS = 1 << 20
#: Buckets whose counts travel in one row.
BUCKETS_AT_ONCE = 1 << 14
#: A word is told by its bucket's rank and 28 more bits of its hash; the 16 bits above them number the lines of one sort.
RANK_SHIFT, LINE_SHIFT = 28, 48
LINES_AT_ONCE = 1 << 16
#: How many candidates a line takes from one word's list at first; where none of them is similar, it takes all.
FEW = 8
TEXTS_AT_ONCE = 512
ENTRIES_AT_ONCE = 300_000
#: The least number of parts that the words of prefixes are dealt to.
PARTS = 1 << 10
#: Size and step of the table that tells which lines may be wanted for verification; it takes 8 MB.
SLOTS = 1 << 26
SLOT_STEP = 7919


def _places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every line of the texts, the number of its text and its place there, both from 0."""
    counts = pc.count_substring(texts, "\n").to_numpy(zero_copy_only=False).astype(np.int64) + 1
    of_text = np.repeat(np.arange(len(counts)), counts)
    return of_text, np.arange(len(of_text)) - np.repeat(np.cumsum(counts) - counts, counts)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words of the texts as hashes, line by line, and how many each line has."""
    data = "\n".join(texts.to_pylist()).encode()
    starts, words = hashed_words(data)
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    return words, np.diff(np.r_[0, np.searchsorted(starts, breaks), len(words)])


def bucket_ranks(docs: DataFrame) -> np.ndarray:
    """The place of each of the ``BUCKETS`` of words in the order of their counts over all texts, the rarest first.

    A task sends its counts in rows of ``BUCKETS_AT_ONCE``, and those of the same buckets are added up as they arrive.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                words = word_hashes("\n".join(batch.column(0)[at:at + TEXTS_AT_ONCE].to_pylist()))
                np.add.at(counts, _bucket(words), 1)
        yield from rows(dict(enumerate(np.split(counts, BUCKETS // BUCKETS_AT_ONCE))))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield from rows(sums)

    def rows(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for part, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.tobytes()])], ["part", "counts"])

    kind = "part int, counts binary"
    sums = docs.select("text").mapInArrow(counted, kind).repartition("part").mapInArrow(added, kind).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    for part, own in zip(sums["part"].to_pylist(), sums["counts"].to_pylist()):
        counts[part * BUCKETS_AT_ONCE:(part + 1) * BUCKETS_AT_ONCE] = np.frombuffer(own, np.int64)
    ranks = np.empty(BUCKETS, np.uint32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(BUCKETS, dtype=np.uint32)
    return ranks


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def line_sets(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """A row per line with a word: where it stands, its set's size, 128-bit print, sketches and prefix.

    Sets so small that one word more or less makes them unlike are similar to equal ones alone; their prefix is empty.
    The sketch has 128 bits in two columns, each bit the parity of how many words of the set fall on it: two sets differ in at
    least as many words as their sketches in bits.
    """
    word_bits = np.uint64((1 << LINE_SHIFT) - 1)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.column("text")[at:at + TEXTS_AT_ONCE]
                (words, counts), (of_text, place) = _words(texts), _places(texts)
                before, filled = np.r_[0, np.cumsum(counts)], np.flatnonzero(counts)
                least = np.zeros(len(counts), np.uint64)
                if len(filled):
                    least[filled] = np.minimum.reduceat(words, before[filled])
                words = ranks[_bucket(words)].astype(np.uint64) << np.uint64(RANK_SHIFT) | words & np.uint64((1 << RANK_SHIFT) - 1)
                for first in range(0, len(counts), LINES_AT_ONCE):
                    n = counts[first:first + LINES_AT_ONCE]
                    line = np.repeat(np.arange(len(n), dtype=np.uint64) << np.uint64(LINE_SHIFT), n)
                    own = np.sort(words[before[first]:before[first + len(n)]] | line)
                    own = own[np.r_[True, own[1:] != own[:-1]][:len(own)]]
                    if len(own):
                        line, *columns = sets((own >> np.uint64(LINE_SHIFT)).astype(np.int64) + first, own & word_bits, least)
                        rows = pa.array(of_text[line] + at)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows),
                             pa.array(place[line].astype(np.int32)), *columns],
                            ["doc_id", "text_hash", "line", "size", "print_1", "print_2", "sketch_1", "sketch_2", "prefix"])

    def sets(line: np.ndarray, words: np.ndarray, least: np.ndarray) -> list:
        """The numbers of the lines with words, and the columns that describe them.

        ``least`` has the smallest whole hash of each line: the shortened ones alone may not tell lines of one word apart.
        """
        starts = np.flatnonzero(np.r_[True, line[1:] != line[:-1]])
        sizes = np.diff(np.r_[starts, len(words)])
        prints = [np.add.reduceat(mix(words | np.uint64(k << LINE_SHIFT)), starts) for k in (1, 2)]
        prints[0] ^= least[line[starts]]
        bit, half = np.uint64(1) << (words & np.uint64(63)), words >> np.uint64(6) & np.uint64(1)
        sketches = [np.bitwise_xor.reduceat(bit * (half == k), starts) for k in (0, 1)]
        lengths = sizes - np.ceil(SIMILARITY * sizes - 1e-9).astype(np.int64) + 1
        lengths[sizes < SIMILARITY * (sizes + 1) - 1e-9] = 0
        ends = np.r_[0, np.cumsum(lengths)]
        prefix = words[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return [line[starts], pa.array(sizes.astype(np.int32)), *(pa.array(x.view(np.int64)) for x in prints + sketches),
                pa.ListArray.from_arrays(ends.astype(np.int32), prefix.view(np.int64))]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(described, f"doc_id {kind}, text_hash long, line int, size int, print_1 long, print_2 long, "
                                      "sketch_1 long, sketch_2 long, prefix array<long>")


def _meetings(word: np.ndarray, at: np.ndarray, size: np.ndarray, sketches: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of entries of one word whose sets may be similar, for entries in the order of their words, then sizes.

    Each entry is compared with those before it that are large enough. Two sets that meet in a prefix word can still be too
    far apart by sketch, or by the words that are left after it. No place comes twice on the same side of one result.
    """
    group = np.cumsum(np.r_[False, word[1:] != word[:-1]][:len(word)]) << 32
    least = np.ceil(SIMILARITY * size - 1e-9).astype(np.int64)
    partners = np.arange(len(word)) - np.searchsorted(group + size, group + least)
    differ = size * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-9
    larger, back = np.flatnonzero(partners), 1
    while len(larger):
        x, y = larger, larger - back
        apart = 0
        for sketch in sketches:
            apart = apart + np.bitwise_count(sketch[x] ^ sketch[y])
            near = np.flatnonzero(apart <= differ[x] + differ[y])
            x, y, apart = x[near], y[near], apart[near]
        left = np.minimum(size[x] - at[x], size[y] - at[y])
        near = size[x] + size[y] - 2 * left <= differ[x] + differ[y]
        yield x[near], y[near]
        back += 1
        larger = larger[partners[larger] >= back]


def _packed(sets: DataFrame) -> DataFrame:
    """The words of ``sets`` (node, size, sketch_1, sketch_2, at, prefix, open) as rows of many entries: part, entries.

    All entries of a word are in the same part; ``at`` is the place of the first word of ``prefix``. An entry is five integers:
    word, node, both sketches, and size, place and ``open`` in one. Spark moves few long rows much faster than a row per entry.
    """
    parts = max(PARTS, int((1 - SIMILARITY) * (sets.agg(F.sum("size")).first()[0] or 0)) // ENTRIES_AT_ONCE)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("prefix")).to_numpy()
            node, size, sketch_1, sketch_2, at, every = (
                np.repeat(batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64), lengths)
                for name in ("node", "size", "sketch_1", "sketch_2", "at", "open"))
            word = batch.column("prefix").flatten().to_numpy()
            at += np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            part = (mix(word.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
            by = np.argsort(part)
            part = part[by]
            entries = np.stack([word, node, sketch_1, sketch_2, size << 32 | at << 1 | every], axis=1).take(by, axis=0)
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
            ends = (np.r_[starts, len(part)] * entries.strides[0]).astype(np.int32)
            rows = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(entries)])
            yield pa.RecordBatch.from_arrays([pa.array(part[starts]), rows], ["part", "entries"])

    return sets.select("node", "size", "sketch_1", "sketch_2", "at", "prefix", "open").mapInArrow(packed, "part int, entries binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The entries of whole parts, a row each, at least ``ENTRIES_AT_ONCE`` together as long as there are so many."""
    own, size, last = [], 0, None
    for batch in batches:
        for part, entries in zip(batch.column("part").to_pylist(), batch.column("entries").to_pylist()):
            if part != last and size >= ENTRIES_AT_ONCE * 40:
                yield np.frombuffer(b"".join(own), np.int64).reshape(-1, 5)
                own, size = [], 0
            own.append(entries)
            size, last = size + len(entries), part
    if own:
        yield np.frombuffer(b"".join(own), np.int64).reshape(-1, 5)


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs (x, y) of nodes that may be similar, y being earlier, from the words of ``sets`` as ``_packed`` takes them.

    Of an ``open`` entry all such pairs come back; of any other one, ``FEW`` of each list, and a pair without y if there are more.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _unpacked(batches):
            word, node, *sketches, rest = (column.copy() for column in entries.T)
            by = np.argsort(word)
            word = word[by]
            by = by[np.argsort(np.cumsum(np.r_[False, word[1:] != word[:-1]]) << 32 | rest[by] >> 32)]
            node, rest, sketches = node[by], rest[by], [sketch[by].view(np.uint64) for sketch in sketches]
            size, at, every = rest >> 32, (rest & 0xFFFFFFFF) >> 1, (rest & 1).astype(bool)
            met, found = np.zeros(len(word), np.int64), []
            for a, b in _meetings(word, at, size, sketches):
                turned = node[a] < node[b]
                for x, y in ((a[~turned], b[~turned]), (b[turned], a[turned])):
                    met[x] += 1
                    keep = every[x] | (met[x] <= FEW)
                    found.append((node[x[keep]], node[y[keep]]))
            more = node[(met > FEW) & ~every]
            x, y = (np.concatenate([np.zeros(0, np.int64), *column]) for column in (zip(*found) if found else ((), ())))
            yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], ["x", "y"])
            yield pa.RecordBatch.from_arrays([pa.array(more), pa.nulls(len(more), pa.int64())], ["x", "y"])

    # Within a task words are put in order by numpy: Spark only brings the rows of a part together.
    return _packed(sets).repartition("part").sortWithinPartitions("part").mapInArrow(compared, "x long, y long")


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = []
        for x, y in zip(batch.column("text_x").to_pylist(), batch.column("text_y").to_pylist()):
            x, y = set(x.encode().lower().split()), set(y.encode().lower().split())
            similar.append(len(x & y) >= SIMILARITY * len(x | y) - 1e-9)
        yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("y"), pa.array(similar)], ["x", "y", "similar"])


def _slots(places: DataFrame) -> np.ndarray:
    """A bit for each of ``SLOTS`` slots: whether a place (text_hash, line) falls on it."""
    slot = (F.col("text_hash").bitwiseAND(SLOTS - 1) + F.col("line") * SLOT_STEP).bitwiseAND(SLOTS - 1) + 1
    rows = (places.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow())
    taken = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for bucket, bits in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist()):
        taken[bucket - 1] = np.frombuffer(bits, np.uint8)
    return taken.ravel()


def _line_texts(places: DataFrame, docs: DataFrame) -> DataFrame:
    """The text of each of ``places`` (node, text_hash, line).

    Lines whose slot no place falls on stay out of the shuffle; with very many places that saves less, and changes nothing.
    """
    taken = _slots(places)

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_text, place = _places(batch.column("text"))
            slot = (batch.column("text_hash").to_numpy()[of_text] % SLOTS + place * SLOT_STEP) % SLOTS
            hit = np.flatnonzero(taken[slot >> 3] >> (slot & 7) & 1)
            if not len(hit):
                continue
            of_text, place = of_text[hit], place[hit]
            own, split = -1, []
            texts = []
            for i, line in zip(of_text.tolist(), place.tolist()):
                if i != own:
                    own, split = i, batch.column("text")[i].as_py().split("\n")
                texts.append(split[line])
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_hash").take(pa.array(of_text)), pa.array(place.astype(np.int32)), pa.array(texts, pa.string())],
                ["text_hash", "line", "text"])

    return (docs.select("text_hash", "text").mapInArrow(picked, "text_hash long, line int, text string")
            .groupBy("text_hash", "line").agg(F.any_value("text").alias("text"))
            .join(places, ["text_hash", "line"]).select("node", "text"))


def _texts_of(pairs: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """The text of every line (node) in ``pairs``."""
    places = settle(pairs.select(F.explode(F.array("x", "y")).alias("node")).distinct().join(firsts, "node")
                    .select("node", "first.text_hash", "first.line"), "line-places")
    return _line_texts(places, docs)


def _checked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (x, y) of line numbers with whether the lines are similar."""
    verified = (pairs.join(texts.toDF("x", "text_x"), "x").join(texts.toDF("y", "text_y"), "y")
                .select("x", "y", "text_x", "text_y").mapInArrow(_verified, "x long, y long, similar boolean"))
    return settle(verified, "checked-lines")


def _all_candidates(rest: DataFrame, firsts: DataFrame) -> DataFrame:
    """All pairs (x, y) for the few lines x of ``rest``, from the whole lists of their words."""
    rest = rest.toDF("node")
    words = settle(firsts.join(rest, "node", "left_semi").select(F.explode("prefix").alias("word")).distinct(), "open-words")
    entries = firsts.select(F.posexplode("prefix").alias("at", "word"), "node", "size", "sketch_1", "sketch_2")
    with settled_for_now(entries.join(words, "word", "left_semi").withColumn("prefix", F.array("word")), "word-lists") as lists:
        again = (lists.join(rest.withColumn("is_open", F.lit(True)), "node", "left")
                 .withColumn("open", F.coalesce("is_open", F.lit(False))).drop("is_open"))
        return settle(_candidates(again).where("y is not null").join(rest.toDF("x"), "x", "left_semi").distinct(), "line-pairs")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Where ``docs`` (doc_id, text, text_hash) repeat an earlier line: doc_id, text_hash and lines, an array of places from 0.

    Lines come in the order of doc_id, then place. A line is repeated if an earlier one has the same set of words or one of a
    similarity of at least ``SIMILARITY``, whether or not that one is repeated itself.
    """
    lines = settle(line_sets(docs, bucket_ranks(docs)), "lines")
    firsts = settle(
        lines.groupBy("print_1", "print_2", "size")
        .agg(F.min(F.struct("doc_id", "text_hash", "line")).alias("first"),
             F.count("*").alias("copies"), *(F.any_value(name).alias(name) for name in ("sketch_1", "sketch_2", "prefix")))
        .repartitionByRange("first").sortWithinPartitions("first")
        .withColumn("node", F.monotonically_increasing_id()), "distinct-lines")
    found = settle(_candidates(firsts.withColumns({"at": F.lit(0), "open": F.lit(False)})).distinct(), "line-pairs")
    pairs = found.where("y is not null")
    places = firsts.select("node", "first")
    with settled_for_now(_texts_of(pairs, places, docs), "line-texts") as texts:
        # Most lines are like the first candidate, so only the others' further ones are looked at.
        checked = _checked(settle(pairs.groupBy("x").agg(F.min("y").alias("y")), "line-pairs"), texts)
        further = pairs.join(checked.where("not similar"), "x", "left_semi").join(checked, ["x", "y"], "left_anti")
        checked = checked.union(_checked(settle(further, "line-pairs"), texts))
    rest = settle(found.where("y is null").join(checked.where("similar"), "x", "left_anti").select("x"), "open-lines")
    if not rest.isEmpty():
        more = settle(_all_candidates(rest, firsts).join(checked, ["x", "y"], "left_anti"), "line-pairs")
        with settled_for_now(_texts_of(more, places, docs), "line-texts") as texts:
            checked = checked.union(_checked(more, texts))
    repeated = checked.where("similar").select("x").distinct()

    known = firsts.join(repeated.toDF("node").withColumn("again", F.lit(True)), "node", "left")
    known = (known.where("again or copies > 1")
             .select("print_1", "print_2", "size", "first", F.coalesce("again", F.lit(False)).alias("again")))
    place = F.struct("doc_id", "text_hash", "line")
    return settle(
        lines.select("print_1", "print_2", "size", "doc_id", "text_hash", "line").join(known, ["print_1", "print_2", "size"])
        .where(F.col("again") | ~place.eqNullSafe(F.col("first")))
        .groupBy("doc_id", "text_hash").agg(F.array_distinct(F.collect_list("line")).alias("lines")), "repeated-lines")


def _left_over(text: str, places: str) -> Column:
    """The text without the lines at ``places``, put together from the runs of lines between them."""
    lines = F.split(text, "\n")
    both = F.struct(lines.alias("lines"), F.concat(F.sort_array(places), F.array(F.size(lines))).alias("ends"))

    def runs(own: Column) -> Column:
        def run(end: Column, i: Column) -> Column:
            start = F.when(i == 0, F.lit(0)).otherwise(F.get(own["ends"], i - 1) + 1)
            return F.slice(own["lines"], start + 1, end - start)

        return F.array_join(F.flatten(F.transform(own["ends"], run)), "\n")

    # As an element of an array, the split text is made once and not again for each run.
    return F.transform(F.array(both), runs)[0]


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with the lines of ``repeated_lines`` taken out of the texts.

    Adds n_removed. Every document stays, even if no line is left; blank lines stay too. A null text stays null. Rows that
    repeat a whole document, id included, count as one document and lose the same lines.
    """
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    found = repeated_lines(keyed.where("text is not null").select("doc_id", "text", "text_hash"))
    found = found.toDF("found_id", "found_hash", "found_lines")
    return (keyed.join(found, (F.col("text_hash") == F.col("found_hash")) & F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .withColumn("text", F.when(F.col("found_lines").isNull(), F.col("text")).otherwise(_left_over("text", "found_lines")))
            .select(*docs.columns, F.coalesce(F.size("found_lines"), F.lit(0)).alias("n_removed")))
