"""The corpus operators against plain versions, on rows made up for these tests."""

import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yardstick.llm import lines, minhash, mixing, nearest_vectors, packing, personal_data, quality, similar_vectors, token_files
from yardstick.llm.components import connected_components
from yardstick.llm.settled import FREE_SHUFFLES, settled_for_now
from yardstick.llm.shingles import WORDS_AT_ONCE, hashed_words, word_hashes
from yardstick.plans.workspace import new_output_dir

DOCS = "doc_id long, text string, source string, block string"


def _words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeiou", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, odd spacing, nulls, an empty and a long text; ``block`` clashes with a name used inside."""
    base = _words(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [base, near, base, "", None, "one two", "a  b \n c ", _words(2, 5000), base + "\n" + _words(3, 60), " lead", _words(3, 60), "ab 😀 é"]
    made = [(i, text, "s" if i % 3 else None, "x") for i, text in enumerate(texts)]
    return made + [made[0], (None, base, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(name, text):
    return np.array([*Tokenizer.from_file(_tokenizer(name)).encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(docs, rows):
    found = packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json")).collect()
    assert sum(row.length for row in found) == sum(len(_ids("byte_bpe_50k.json", row[1])) // 4 for row in rows)
    long = sorted((row.start, bytes(row.ids)) for row in found if row.doc_id == 7)
    assert b"".join(ids for _, ids in long) == _ids("byte_bpe_50k.json", rows[7][1]) and {len(ids) for _, ids in long[1:]} == {4096}
    sequences = {}
    for row in found:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 1024


def test_plan_pairs_large_pieces_and_fills_gaps():
    counts = {1024: 3, 700: 2, 400: 1, 324: 2, 100: 5}
    runs = packing.plan_sequences(counts)
    assert Counter({length: sum(r.count for r in runs if r.length == length) for length in counts}) == Counter(counts)
    assert max(r.sequence + -(-r.count // r.each) for r in runs) == 6


def test_token_files_give_back_every_document(spark, docs, rows):
    folder = new_output_dir(spark, "test-tokens")
    token_files.write_token_files(docs, _tokenizer("word_bpe_49k.json"), folder)
    found = token_files.with_starts(spark, folder, token_files.read_token_files(spark, folder)).orderBy("start").collect()
    assert Counter((row.doc_id, zlib.crc32(row.ids)) for row in found) == Counter((row[0], zlib.crc32(_ids("word_bpe_49k.json", row[1]))) for row in rows)
    assert [row.start for row in found] == np.cumsum([0, *(row.n_tokens for row in found)])[:-1].tolist()


@pytest.mark.parametrize("bits", [1, 7, 16, 17])
def test_packed_ids_are_read_from_any_place(bits):
    ids = np.random.default_rng(1).integers(0, 2**bits, 3000).astype("<u4")
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == 3 * 128 * bits
    assert (token_files.unpack_bits(packed, bits, 1000, 2500) == ids[1000:2500]).all()


def test_a_word_has_the_same_hash_wherever_it_stands():
    starts, found = hashed_words(b"  Ab cd\nab  CD \x0bq")
    assert starts.tolist() == [2, 5, 8, 12, 16]
    assert found[0] == found[2] and found[1] == found[3] and len(set(found.tolist())) == 3
    words = [f"w{i}" for i in range(2 * WORDS_AT_ONCE + 5)]
    found = word_hashes(" ".join(words))
    assert len(set(found.tolist())) == len(words)
    assert all(word_hashes(words[i])[0] == found[i] for i in range(0, len(words), 501))
    assert word_hashes("x" * 1_000_000 + " ab")[1] == word_hashes("ab")[0]
    assert len(word_hashes("")) == len(word_hashes(" \n")) == 0


def test_scratch_tables_go_and_settings_stay(spark):
    before = spark.conf.get(FREE_SHUFFLES, None)
    with settled_for_now(spark.range(9).groupBy((F.col("id") % 3).alias("of")).count(), "test-scratch") as table:
        assert sorted(table.collect()) == [(0, 3), (1, 3), (2, 3)]
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
        assert os.path.isdir(folder)
    assert not os.path.exists(folder) and spark.conf.get(FREE_SHUFFLES, None) == before


@pytest.mark.parametrize("few", [0, 1, lines.FEW])
def test_lines_are_repeated_from_a_similarity_of_four_fifths(spark, monkeypatch, few):
    """Lines of ten words, made up: 9 in common of 11 is enough, 8 of 12 is not; the first candidate may be the wrong one."""
    monkeypatch.setattr(lines, "FEW", few)
    words = [f"word{i}" for i in range(10)]
    texts = [words, [*words[:9], "new"], [*words[:8], "un", "like"], [*words[:8], "un", "alike"]]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = {row.doc_id: row.n_removed for row in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = [set(text) for text in texts]
    assert found == {i: int(any(len(own & sets[j]) >= 0.8 * len(own | sets[j]) for j in range(i))) for i, own in enumerate(sets)}


def test_short_lines_are_repeated_too(spark):
    """Of lines with few different words, equal sets are repeated, and four words are like the same with a fifth."""
    texts = ["All rights reserved.\n\nyes", "yes\n\nall  rights reserved.\nno", "版权所有\nha ha ha ha ha ha", "ha ha\n版权所有\n \nAll rights", "a b c d", "e d c b a", "a b c"]
    found = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row.text for row in found] == [texts[0], "\nno", texts[2], " \nAll rights", texts[4], "", texts[6]]


def test_a_text_of_very_many_repeated_lines(spark):
    """300,000 lines of which half repeat an earlier one; made up for this test."""
    many = "\n".join(f"line{i // 2 if i % 4 < 2 else i} x" for i in range(300_000))
    found = lines.without_repeated_lines(spark.createDataFrame([(1, many)], "doc_id long, text string")).first()
    left = list(dict.fromkeys(many.split("\n")))
    assert found.text.split("\n") == left and found.n_removed == 300_000 - len(left)


def test_words_to_compare_travel_many_in_a_row(spark):
    """120,000 words of 3,000 made-up sets, of which 500 are different: all of one word meet, in at most 500 rows."""
    words = F.transform(F.sequence(F.lit(0), F.lit(39)), lambda i: (F.col("node") * 7 + i) % 500)
    sets = spark.range(0, 3000, 1, 1).select(
        F.col("id").alias("node"), F.lit(200).alias("size"), (-F.col("id")).alias("sketch_1"), F.lit(-1).cast("long").alias("sketch_2"),
        F.lit(0).alias("at"), F.lit(False).alias("open")).withColumn("prefix", words)
    rows = lines._packed(sets).collect()
    found = [(row.part, *entry) for row in rows for entry in np.frombuffer(row.entries, np.int64).reshape(-1, 5).tolist()]
    assert len(rows) <= 500 and len({(part, word) for part, word, *_ in found}) == 500
    expected = [((node * 7 + at) % 500, node, -node, -1, 200 << 32 | at << 1) for node in range(3000) for at in range(40)]
    assert sorted(entry[1:] for entry in found) == sorted(expected)


def test_near_duplicates_share_the_smallest_id(docs):
    found = {row.doc_id: row.component_id for row in minhash.near_duplicates(docs).where("doc_id is not null").collect()}
    assert found == {i: 0 if i in (0, 1, 2) else 8 if i == 8 else i for i in range(12)}
    kept = minhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 3, 4, 5, 6, 7, 8, 9, 10, 11]


def test_near_duplicates_equal_comparing_all_pairs(spark):
    """Made-up texts that share between half and all of their words, some of them in repeated rows."""
    rng = random.Random(7)
    texts = []
    for base in range(12):
        words = _words(base + 50, 90).split()
        for _ in range(6):
            cut = rng.randint(0, 40)
            texts.append(" ".join([*words[cut:], *_words(rng.random(), rng.randint(0, 12)).split()]))
    rows = list(enumerate(texts))
    found = {row.doc_id: row for row in minhash.near_duplicates(spark.createDataFrame(rows + rows[:5] * 3, "doc_id long, text string")).collect()}
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in (text.split() for text in texts)]
    first = list(range(len(sets)))
    for _ in sets:
        for i, own in enumerate(sets):
            first[i] = min(first[j] for j, other in enumerate(sets) if 100 * len(own & other) >= 75 * len(own | other))
    assert [found[i].component_id for i in range(len(sets))] == first and 12 < len(set(first)) < len(sets)
    assert [found[i].n_shingles for i in range(len(sets))] == [len(own) for own in sets]


def test_signatures_estimate_similarity():
    values = np.random.default_rng(2).integers(0, 2**63, 1500).astype(np.uint64)
    a, b = minhash.super_minhash(values[:1000]), minhash.super_minhash(values[500:])
    assert abs((a == b).mean() - 1 / 3) < 0.15


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (1, 2)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 31), 1), **dict.fromkeys(range(100, 140), 100)}


def test_repeated_lines_go_from_later_documents(docs):
    found = {row.doc_id: row for row in lines.without_repeated_lines(docs.where("doc_id is not null")).collect()}
    assert [i for i, row in found.items() if row.n_removed] == [1, 2, 8, 10] or {i for i, row in found.items() if row.n_removed} == {1, 2, 8, 10}
    assert found[8].text == _words(3, 60) and found[4].text is None and found[6].text == "a  b \n c "


def test_sources_reach_their_targets(spark):
    made = [(i, source, 10 + i % 7) for source, n in (("a", 300), ("b", 900), (None, 40)) for i in range(n)] + [(9999, "c", 0)]
    found = mixing.mix_sources(spark.createDataFrame(made, "doc_id long, source string, size long"), cycle=(5, 2, 1)).collect()
    by_source = {}
    for row in found:
        assert 0 <= row.taken <= 3 * row.size
        own = by_source.setdefault(row.source, [row.target, 0, row.source_size])
        own[1] += row.taken
    assert len(found) == len(made)
    assert all(abs(taken - target) <= 64 and target <= 3 * size for target, taken, size in by_source.values())
    assert abs(sum(x[0] for x in by_source.values()) - sum(row[2] for row in made)) < 1e-6


def test_vectors_link_by_cosine_within_a_label(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    vectors = np.vstack([base, base + rng.normal(size=base.shape) * 0.05, base[:3]])
    made = [(i, [float(x) for x in v], i % 3 % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, made[0][1], None)]
    found = {row.vec_id: row for row in similar_vectors.similar_vectors(spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.equal.outer([x[2] for x in made], [x[2] for x in made])
    links = ((unit @ unit.T >= 0.98) & same).sum(axis=1) - 1
    assert [found[i].n_links for i in range(len(made))] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(900, 904))


def test_a_large_group_of_near_copies_is_linked(spark):
    """A third of the vectors are near copies of one; at least nine in ten of their links are found."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 64))
    vectors[:1000] = vectors[0] + rng.normal(size=(1000, 64)) * 0.13
    made = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = similar_vectors.similar_vectors(spark.createDataFrame(made, "vec_id long, embedding array<double>, label int")).agg(F.sum("n_links")).first()[0]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = int((unit @ unit.T >= 0.98).sum()) - len(unit)
    assert links > 500_000 and 0.9 * links <= found <= links


def test_vectors_of_another_length_link_too(spark):
    rng = np.random.default_rng(8)
    made = [[1.0, 0.0, 0.0], [1.0, 0.01, 0.0], *rng.normal(size=(40, 5)).tolist(), *(2 * rng.normal(size=(1, 9))).tolist() * 2]
    rows = [(i, v, 0) for i, v in enumerate(made)]
    found = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {row.vec_id: row.component_id for row in found if row.n_links} == {0: 0, 1: 0, 42: 42, 43: 42}


def test_lists_stay_short_as_vectors_grow():
    """With pivots as the square root of their number, vectors meet about as many others however many there are."""
    rng = np.random.default_rng(9)
    met = []
    for n in (2_000, 32_000):
        vectors = similar_vectors.unit(rng.normal(size=(n, 32)))
        pivots = similar_vectors.spread_pivots(vectors, int((2 * 12 * n / similar_vectors.LIST_LENGTH)**0.5))
        lists = Counter(key for vector in vectors for key in similar_vectors.list_keys(vector, pivots).tolist())
        met.append(sum(size**2 for size in lists.values()) / n)
    assert met[1] < 3 * met[0]


def test_search_equals_scoring_everything(spark):
    vectors = np.random.default_rng(4).integers(-20, 20, (600, 8))
    stored = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 8), (700, None)], "vec_id long, vector array<long>")
    found = {}
    for row in nearest_vectors.top_inner_products(stored, stored.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(600) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert found[query] == [(i, scores[i]) for i in best]


def test_search_costs_little_more_than_the_inner_products():
    rng = np.random.default_rng(6)
    vectors = rng.integers(-40, 40, (20_000, 64))
    vectors[:3_000] = vectors[0]
    stored = pa.table({"vec_id": np.arange(len(vectors)), "vector": pa.array(list(vectors), pa.list_(pa.int64()))})
    queries = stored.take(np.arange(0, len(vectors), 20))
    began = time.process_time()
    plain = np.partition(vectors[::20].astype(float) @ vectors.T.astype(float), -21, axis=1)
    between = time.process_time()
    found = nearest_vectors.search_group(queries, stored, 20)
    assert time.process_time() - between < 5 * (between - began)
    assert found["query_id"].to_pylist() == np.repeat(queries["vec_id"], 20).tolist()
    assert (found["score"].to_numpy().reshape(-1, 20).min(axis=1) >= plain[:, -21]).all()
    assert found["vec_id"].to_pylist()[:20] == list(range(1, 21))


@pytest.mark.parametrize("greatest", [3, 20_000, 2**28])
def test_search_is_exact_for_numbers_of_any_size(greatest):
    rng = np.random.default_rng(greatest)
    vectors = rng.integers(-greatest, greatest, (900, 4))
    stored = pa.table({"vec_id": rng.permutation(900), "vector": pa.array(list(vectors), pa.list_(pa.int64()))})
    found = nearest_vectors.search_group(stored.slice(0, 200), stored, 7).to_pylist()
    ids = stored["vec_id"].to_pylist()
    for i in range(200):
        scores = (vectors @ vectors[i]).tolist()
        best = sorted((-score, other) for score, other in zip(scores, ids) if other != ids[i])[:7]
        assert [(-row["score"], row["vec_id"]) for row in found[7 * i:7 * i + 7]] == best


def test_personal_data_is_found_where_checks_hold(spark):
    text = ("😀 a@b.co_d@e.org 1.2.3.4 1.2.3.999 card 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (202) 555-0100 "
            "IBAN GB82WEST12345698765432 or GB83WEST12345698765432; my SSN 123-45-6789, part 123-45-6789")  # all made up
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string"))
    spans = {row.doc_id: [(x.kind, text[x.start:x.end]) for x in row.spans] for row in found.collect()}
    assert spans == {1: [("email", "a@b.co"), ("email", "_d@e.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0100"),
                         ("iban", "GB82WEST12345698765432"), ("ssn", "123-45-6789")], 2: [], 3: []}


def test_numbers_of_a_list_share_their_context(spark):
    many = [f"{i}-45-6789" for i in range(100, 160)]  # all numbers here are made up
    texts = {"SSN: " + ", ".join(many): 60, "123-45-6789 (SSN)": 1, "123-45-6789 and 321-54-9876 are SSN": 2, "SSN\nAnn Lee 123-45-6789\nBo Ray 321-54-9876": 2,
             "123-45-6789, 321-54-9876": 0, "SSN 123-45-6789, then part 321-54-9876, 321-54-9877": 1}
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [sum(x.kind == "ssn" for x in row.spans) for row in found] == list(texts.values())


def test_quality_is_learned_from_positives_alone(spark):
    good = [(i, _words(i, 80)) for i in range(200)]
    bad = [(i, _words(i, 80).upper().replace(" ", "!! ")) for i in range(200, 300)]
    docs = spark.createDataFrame([*good, *bad, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 300, 2)] + [(5, None), (5000, 1)], "doc_id long, quality int")
    scores = {row.doc_id: row.score for row in quality.score_quality(docs, labels).where("held_out or doc_id >= 900").collect()}
    assert all(0 <= score <= 1 for score in scores.values()) and {900, 901} <= scores.keys()
    assert all((score >= 0.3) == (i < 200) for i, score in scores.items() if i < 900)
    assert quality.good_documents(docs, labels).where("doc_id between 200 and 299").count() == 0


def test_tables_without_rows(spark, docs):
    none = docs.limit(0)
    assert packing.pack_documents(none, _tokenizer("byte_bpe_50k.json")).count() == 0
    assert minhash.near_duplicates(none).count() == lines.without_repeated_lines(none).count() == 0
    assert mixing.mix_sources(none.withColumn("size", F.lit(1))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int, vector array<long>")
    assert similar_vectors.similar_vectors(vectors).count() == nearest_vectors.top_inner_products(vectors, vectors).count() == 0
    assert quality.score_quality(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
