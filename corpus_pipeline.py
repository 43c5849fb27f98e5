"""From raw documents to training sequences: poor texts go, then near duplicates, then repeated passages; the rest is packed.

Each stage takes (spark, docs, base_dir) and works on all that the one before
kept. Stages are written and read again, so a lost executor costs no more than
its part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm import quality_rules
from ledgerlake.llm.encoding import tokenizer_path
from ledgerlake.llm.fingerprints import near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.queries import WORD_LEVEL
from ledgerlake.llm.repeated_passages import remove_repeats
from ledgerlake.session import scratch_folder


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the latest quality policy, unchanged. Null and empty texts fail it."""
    failed = quality_rules.ledger(F.col("text"))["failed"]
    return docs.where(quality_rules.passes(failed, quality_rules.POLICIES[quality_rules.LATEST]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, unchanged.

    Rows are told apart by a hash of id and text, so neither repeated nor null
    ids confuse them. The least hash of a group stays; of equal rows, one does.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed, words=4, bits=4, id_column=key)
    first = groups.where("id = group_id").select(F.col("id").alias(key)).distinct()
    copy = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return keyed.join(first, key, "left_semi").withColumn(f"{key}_copy", copy).where(F.col(f"{key}_copy") == 1).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without passages of 20 words or more that an earlier one holds.

    A text that loses words has one blank between those left; the others are
    unchanged. ``n_chars`` follows the text. Other columns stay, whatever their names.
    """
    places = {c: f"in{i}" for i, c in enumerate(docs.columns)}
    searched = remove_repeats(docs.toDF(*places.values()), width=20, id_column=places["doc_id"], text_column=places["text"])
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col(places["text"]))
    now = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return searched.select(*(now.get(c, F.col(place)).alias(c) for c, place in places.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, one row for each piece of a document, in place of the texts."""
    return pack_documents(docs, tokenizer_path(WORD_LEVEL), end_id=1, length=2048).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each one's result lies below the shared folder."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/stage-{place}")
        docs = spark.read.parquet(f"{folder}/stage-{place}")
    return docs
