"""The text operators applied to whole tables, with production parameters. Each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import quality_rules, url_rules
from ledgerlake.llm.article_text import extract_articles
from ledgerlake.llm.encoding import tokenizer_path
from ledgerlake.llm.fingerprints import near_duplicates
from ledgerlake.llm.licences import scan_licences
from ledgerlake.llm.manifest import prove_rows, row_digest
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.neighbours import nearest
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.repeated_passages import remove_repeats
from ledgerlake.llm.spelling import group_spellings, letter_runs, small_letters
from ledgerlake.llm.token_files import read_token_files, write_token_files
from ledgerlake.llm.tree_encoding import encode_and_decode
from ledgerlake.session import scratch_folder

BYTE_LEVEL, WORD_LEVEL = "byte_bpe_50k.json", "word_bpe_49k.json"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth one."""
    found = nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.withColumnRenamed("id", "vec_id")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, and its length."""
    pages = extract_articles(_table(spark, base_dir, "pages"))
    return pages.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def unrepeated_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and a digest of the rest."""
    kept = remove_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality ledger of every document, and what the base rules and the latest policy say."""
    entries = quality_rules.write_ledger(_table(spark, base_dir, "documents"))
    return entries.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(F.col("failed"), quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(F.col("failed"), quality_rules.POLICIES[quality_rules.LATEST]).alias("kept"),
        F.col("failed").alias("failed_rules"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = scan_licences(_table(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the rules allow each page's address."""
    return url_rules.judge_urls(_table(spark, base_dir, "pages")).withColumnRenamed("id", "page_id")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token files below the shared folder, and reads back where each lies."""
    folder = scratch_folder(spark, "tokens")
    write_token_files(_table(spark, base_dir, "documents"), folder, tokenizer_path(BYTE_LEVEL), end_id=0)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, and the first document of its group of near duplicates."""
    groups = near_duplicates(_table(spark, base_dir, "documents"), words=4, bits=4)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("group_id").alias("component_id"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(_table(spark, base_dir, "documents"), tokenizer_path(WORD_LEVEL), end_id=1, length=2048)
    return pieces.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of their text."""
    encoded = encode_and_decode(_table(spark, base_dir, "documents"), tokenizer_path(WORD_LEVEL))
    return encoded.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def manifest_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's proof in the dataset's tree, and whether it holds when a fifth of the texts have lost their capitals."""
    docs = _table(spark, base_dir, "documents")

    def leaf(text):
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf(small_letters(F.col("text"))))
    proofs = prove_rows(docs, leaf(F.col("text")), changed)
    return proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 by turns."""
    return mix_sources(_table(spark, base_dir, "documents"), weights=(1, 2, 3), most=3).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and their more frequent forms, after one in 31 has lost a letter, as typing errors would have it."""
    runs = letter_runs(_table(spark, base_dir, "documents"))
    drawn = F.crc32(F.concat(F.col("id").cast("string"), F.lit(":"), F.col("word")))
    at = (drawn % F.char_length("word")).cast("int")
    short = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.char_length("word")))
    return group_spellings(runs.select(F.when(drawn % 31 == 0, short).otherwise(F.col("word")).alias("word")))
