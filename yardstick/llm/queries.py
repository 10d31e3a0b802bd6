"""The corpus operators applied to whole tables: each function takes a session and the folder of the tables.

Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.llm import (
    hard_negatives, licenses, lines, minhash, mixing, nearest_vectors, packing, personal_data, quality,
    ranked_search, similar_vectors, token_files,
)
from yardstick.llm.settled import settle
from yardstick.plans.workspace import new_output_dir
from yardstick.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(settle(pieces, "token-pieces"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as files of packed token ids and reports each document as it is read back from them."""
    files = new_output_dir(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), files)
    documents = token_files.read_token_files(spark, files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(spark, files, documents).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    found = minhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and whether it is good enough to keep."""
    scored = quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts by kind and a checksum of the spans of the base kinds."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *map(count, personal_data.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2 and 1 by turns."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(docs, cycle=(5, 2, 1)).select("doc_id", "size", "source_size", "target", "taken")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links to near duplicates of its label, its group, and whether it is the one to keep."""
    found = similar_vectors.similar_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without lines that an earlier document or line has, and how many were removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs)


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", nearest_vectors.scaled_vector(F.col("embedding")).alias("vector"))
    return nearest_vectors.top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names one of four common licences, and every licence that its notices point to."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"))
    named = F.filter("places", lambda place: place["template"] < len(licenses.NAMES))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(F.transform("named", lambda place: place["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("named", lambda place: place["start"])).cast("long").alias("last_word"),
        labels(F.col("named")).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda place: place["share"])), F.lit(0.0)).alias("score"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return ranked_search.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector. Every seventh vector gets the next label first, so that labels are not all alike."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", label.alias("label"), nearest_vectors.scaled_vector(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.hard_negatives(vectors, anchors=F.col("vec_id") % 100 == 0)
