"""Plans that run each operator on a directory of corpus tables and return auditable results.

Every plan is called as ``name(spark, data_dir)``, processes full tables, and reports counts and
digests instead of large outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.functions.columns import sha256
from stillwatch.llm import bpe, language, packing, warc
from stillwatch.llm.chat import format_chats
from stillwatch.llm.exact_dedup import ExactDeduplication
from stillwatch.llm.quality_classifier import classify_quality
from stillwatch.llm.quality_rules import check_quality
from stillwatch.llm.simhash import find_near_duplicate_groups
from stillwatch.llm.site_templates import extract_main_text
from stillwatch.llm.vocabulary import Vocabulary, load_vocabulary
from stillwatch.runtime import WIDE_ROW_DEFAULTS, apply_defaults, resolve_output_folder
from stillwatch.sources.filesystem import Location
from stillwatch.sources.store import save
from stillwatch.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_SCORE_THRESHOLD = 0.7

_ROW_GROUP_BYTES = 2**27

EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept,
       sha256(text) AS text_sha256
FROM normal
WINDOW equal AS (PARTITION BY text)
"""


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` without enforcing a schema.

    A single file no larger than a row group is not splittable, so it is repartitioned.
    """
    apply_defaults(spark, WIDE_ROW_DEFAULTS)
    location = Location(spark.sparkContext, table_path(data_dir, table_name))
    df = spark.read.parquet(str(location))
    if location.is_file() and location.size() <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def load_default_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``path``, defaulting to `TOKENIZER_FILE` in ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, excluding one ``held_out`` fold of four from model training."""
    is_held_out = _in_fold(2, folds=4)
    labels_df = read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    scores_df = classify_quality(read_corpus(spark, data_dir, "documents"), labels_df)
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return scores_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes after per-source boilerplate removal."""
    return check_quality(read_corpus(spark, data_dir, "documents")).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training text and report the repairs applied."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing its site's template."""
    texts_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "template_blocks")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, deduplicating payloads, and return the records read back."""
    output = resolve_output_folder(spark, output)
    archive_files = warc.write_archives(
        read_corpus(spark, data_dir, "pages"), f"{output}/archives"
    )
    entries_df = warc.read_archives(archive_files, payloads=False)
    save(warc.quarantined(entries_df), f"{output}/quarantine")
    records_df = warc.resolve_revisits(entries_df)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return packing_report(
        read_corpus(spark, data_dir, "documents"), load_default_vocabulary(tokenizer)
    )


def packing_report(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build the `packed_pieces` report for an arbitrary DataFrame of documents."""
    pieces_df = packing.split_into_pieces(
        bpe.encode_documents(docs_df, vocabulary, bpe.compiled_encoder)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run streaming exact deduplication and report the retained copy for each document."""
    deduplication = ExactDeduplication(spark, table_path(data_dir, "documents"), output)
    deduplication.job.catch_up()
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return deduplication.groups().select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding one ``held_out`` fold of five from training."""
    docs_df = read_corpus(spark, data_dir, "documents")
    is_held_out = _in_fold(0, folds=5)
    predictions_df = language.identify_languages(
        docs_df, language.train_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary(tokenizer)
    encoded_df = bpe.encode_documents(
        read_corpus(spark, data_dir, "documents"), vocabulary
    )
    return bpe.decode_documents(encoded_df, vocabulary).select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        sha256("ids").alias("ids_sha256"),
        sha256("text").alias("decoded_sha256"),
    )
