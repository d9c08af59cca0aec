"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous
stage. Every stage except the last preserves the input schema.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from stillwatch.llm.exact_dedup import drop_exact_duplicates
from stillwatch.llm.language import filter_by_language, train_language_model
from stillwatch.llm.plans import load_default_vocabulary, packing_report, read_corpus
from stillwatch.llm.quality_rules import apply_quality_rules
from stillwatch.llm.simhash import drop_near_duplicates
from stillwatch.runtime import resolve_output_folder
from stillwatch.sources.filesystem import Location, make_staging_name


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive and mostly boilerplate docs."""
    return apply_quality_rules(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently classified as one of the corpus's labelled languages."""
    return filter_by_language(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the lowest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash distance and keep the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return packing_report(docs, load_default_vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet`` and return the last one's result.

    Each result is stored for the next stage, in a table under ``output`` that is named after its
    own. A stage that has been stored there is not run again, so a failed run can be resumed.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    output = resolve_output_folder(spark, output)
    for name, stage in STAGES:
        table_path = Location(spark.sparkContext, f"{output}/{name}")
        if not table_path.exists():
            staging_path = Location(
                spark.sparkContext, f"{output}/{make_staging_name()}"
            )
            stage(spark, docs, sf_dir).write.parquet(str(staging_path))
            staging_path.move_to(table_path)
        docs = spark.read.parquet(str(table_path))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate and pack a table of documents."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    run(builder.getOrCreate(), args.data, args.output).show()


if __name__ == "__main__":
    main()
