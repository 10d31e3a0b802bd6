"""From raw documents to packed training sequences, one stage after the other.

Each stage takes a session, the documents that the stage before it kept, and the folder of the tables. All but the last
return documents with the columns they got.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.llm import lines, minhash, mixing, packing, quality
from yardstick.llm.queries import tokenizer_file
from yardstick.llm.settled import settle
from yardstick.sources.tables import read_table


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out that an earlier document has, and then the documents of which nothing is left."""
    left = lines.without_repeated_lines(docs)
    return _as_documents(left.where("n_removed = 0 or trim(text) <> ''"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash.one_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until the sources weigh 5, 2 and 1 by turns."""
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    return _as_documents(mixing.repeated_texts(mixing.mix_sources(sized, cycle=(5, 2, 1))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; every stage's result is written to the shared folder before the next begins."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name)
    return docs
