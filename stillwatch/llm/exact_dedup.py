"""Exact deduplication as a stateful streaming job.

State is stored on disk in RocksDB and never expires. It maps the SHA-256 of each text to the id
and locator (file and row) of the first document with that text. A later document with the same
digest is a candidate duplicate, confirmed only after both texts have been fetched and compared in
full. Only built-in Spark functions are used.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space.
Null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwatch.functions.columns import sha256
from stillwatch.llm.locators import (
    LOCATOR_TYPE,
    build_locator_bitmaps,
    ensure_parquet_source,
    locator,
    read_excluding_rows,
    with_membership_flag,
)
from stillwatch.operators.joins import Lookup
from stillwatch.runtime import (
    WIDE_ROW_DEFAULTS,
    apply_defaults,
    cached,
    materialize,
    resolve_output_folder,
)
from stillwatch.sources.watching import watch_files
from stillwatch.streaming.job import LiveJob

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_INGESTED_SCHEMA = f"batch bigint, doc_id bigint, locator {LOCATOR_TYPE}, digest binary"
_DEDUP_RESULTS_SCHEMA = (
    f"doc_id bigint, locator {LOCATOR_TYPE}, digest binary, "
    f"first struct<doc_id bigint, locator {LOCATOR_TYPE}>, rival string"
)
# Single spaces need no replacement, and skipping them avoids most of the work.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalize_text(text: Column | str) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _WHITESPACE_PATTERN, " ")


class ExactDeduplication:
    """A streaming deduplication job over a Parquet file or an append-only directory of documents.

    Call ``job.catch_up()`` or ``job.run()``. A new instance with the same ``output`` resumes from
    the saved state. Source files must not change, because locators point into them; the job fails
    if the texts for a digest match cannot be fetched. Each document gets one row in the
    ``verdicts`` table, where ``first`` is null for a new digest and otherwise identifies its first
    occurrence. If the texts differ (a hash collision), ``rival`` holds the colliding text.

    Hashing runs in bounded micro-batches. Verification processes all pending digests at once, so
    during a backlog an old file is reopened only a few times instead of once per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None = None,
        hex_digest: Callable[[Column], Column] = sha256,
    ):
        apply_defaults(spark, WIDE_ROW_DEFAULTS)
        self.spark = spark
        self.source = source
        self.job = LiveJob(
            spark, resolve_output_folder(spark, output), keep_state_open=False
        )
        self.verdicts = self.job.log("verdicts")
        self._hex_digest = hex_digest
        digest = self._digest(normalize_text("text"))
        hashed_df = watch_files(spark, source, DOCUMENTS_SCHEMA).select(
            "doc_id", locator(), digest
        )
        # Both branches below read this narrow table, so each text is hashed only once.
        self.job.add(
            "arrivals", hashed_df.writeStream.foreachBatch(self._note_arrivals)
        )
        ingested_df = self.job.log("arrivals").watch(_INGESTED_SCHEMA)
        state_df = ingested_df.groupBy("digest").agg(
            F.min(F.struct("batch", "doc_id", "locator")).alias("first"),
            F.count("*").alias("seen"),
        )
        first_seen_df = state_df.filter("seen > 1").select("first.*", "digest")
        combined_df = ingested_df.withColumn("arrives", F.lit(True)).union(
            first_seen_df.select("*", F.lit(False))
        )
        self.job.for_each_batch("verdicts", combined_df, self._judge, mode="update")

    def groups(self) -> DataFrame:
        """Return the duplicate group of every document processed so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and
        ``locator``. Each group keeps the document with the smallest id, regardless of arrival
        order. Null ids sort last, and ties are broken by the smallest ``locator``.
        """
        results_df = self.verdicts.read(schema=_DEDUP_RESULTS_SCHEMA)
        results_df = results_df.withColumn("content", F.struct("digest", "rival"))
        is_confirmed = F.col("rival").isNull()
        first_sort_key = F.when(
            is_confirmed, _dedup_sort_key(F.col("first.doc_id"), F.col("first.locator"))
        )
        row_sort_key = _dedup_sort_key(F.col("doc_id"), F.col("locator"))
        duplicate_groups = results_df.filter("first IS NOT NULL").groupBy("content")
        duplicate_groups = duplicate_groups.agg(
            F.min(F.least(row_sort_key, first_sort_key)).alias("keeper"),
            (F.count("*") + F.max(is_confirmed).cast("int")).alias("group_size"),
        )
        canonical = F.coalesce("keeper", row_sort_key)
        return (
            Lookup(materialize(duplicate_groups), "content", narrow_facts=True)
            .join(results_df.withColumn("spread", F.col("locator.row")), "left")
            .select(
                "doc_id",
                canonical["doc_id"].alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                (canonical["locator"] == F.col("locator")).alias("kept"),
                "digest",
                "locator",
            )
        )

    def kept_documents(self) -> DataFrame:
        """Return the source rows with all columns, excluding the duplicates found by `groups`."""
        return read_excluding_rows(self.source, self.groups().filter("NOT kept"))

    def _digest(self, text: Column) -> Column:
        return F.unhex(self._hex_digest(text)).alias("digest")

    def _note_arrivals(self, hashed_df: DataFrame, batch_id: int) -> None:
        """Write rows with their batch id as the arrival order. Unlike a clock, it is monotonic."""
        ingested_df = hashed_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        self.job.pass_on("arrivals", ingested_df, batch_id)

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        first_seen_df = batch_df.filter("NOT arrives")
        first_by_digest = first_seen_df.select(
            "digest", F.struct("doc_id", "locator").alias("first")
        )
        ingested_df = batch_df.filter("arrives").withColumn(
            "spread", F.col("locator.row")
        )
        annotated_df = Lookup(first_by_digest, "digest", narrow_facts=True).join(
            ingested_df, "left"
        )
        annotated_df = annotated_df.withColumn(
            "first", F.expr("if(first.locator = locator, null, first)")
        )
        candidates_df = annotated_df.filter("first IS NOT NULL").select("locator")
        with cached(candidates_df), cached(
            self._texts_of(candidates_df, first_seen_df.select("locator"))
        ) as texts_df:
            originals_df = texts_df.filter("NOT hit").selectExpr(
                "digest", "text AS original"
            )
            pairs_df = Lookup(originals_df, "digest", narrow_facts=True).join(
                texts_df.filter("hit")
            )
            with cached(
                pairs_df.selectExpr("locator", "nullif(text, original) AS rival")
            ) as compared_df:
                if compared_df.count() != candidates_df.count():
                    raise FileNotFoundError(
                        f"files of {self.source} have changed or are gone"
                    )
                collisions = Lookup(
                    compared_df.filter("rival IS NOT NULL"),
                    "locator",
                    narrow_facts=True,
                )
                results_df = collisions.join(annotated_df, "left")
                results_df = results_df.select(
                    "doc_id", "locator", "digest", "first", "rival"
                )
                self.verdicts.write(results_df, batch_id)

    def _texts_of(
        self, candidates_df: DataFrame, first_seen_df: DataFrame
    ) -> DataFrame:
        """Fetch the normalized ``text`` at each ``locator``, reading only the referenced files."""
        files = (
            candidates_df.union(first_seen_df)
            .select("locator.file")
            .distinct()
            .collect()
        )
        file_filter = F.col("_metadata.file_path").isin([file for (file,) in files])
        reader = candidates_df.sparkSession.read.schema(DOCUMENTS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        docs = reader.parquet(self.source).filter(file_filter).select(locator(), "text")
        docs = with_membership_flag(
            with_membership_flag(docs, "hit", build_locator_bitmaps(candidates_df)),
            "holds",
            build_locator_bitmaps(first_seen_df),
        )
        matched_df = docs.filter("hit OR holds").withColumn(
            "text", normalize_text("text")
        )
        return matched_df.select(
            "locator", "locator.row", "hit", "text", self._digest(F.col("text"))
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one unmodified row per distinct text, as chosen by `ExactDeduplication.groups`."""
    deduplication = ExactDeduplication(docs.sparkSession, ensure_parquet_source(docs))
    deduplication.job.catch_up()
    return deduplication.kept_documents().toDF(*docs.columns)


def _dedup_sort_key(doc_id: Column, locator: Column) -> Column:
    is_null_id = doc_id.isNull().alias("unnamed")
    return F.struct(is_null_id, doc_id.alias("doc_id"), locator.alias("locator"))
