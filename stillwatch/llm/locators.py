"""Select or filter out Parquet rows by file position, without shuffling document text.

A locator is a file path and a row index within that file. Locator sets are stored as bitmaps, with
one bit per row of the files they reference. Under the default limit, the bitmaps can be broadcast
for up to about 400 million rows; only above that does `Lookup` fall back to a shuffle.
"""

from __future__ import annotations

import posixpath
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwatch.operators.joins import Lookup
from stillwatch.runtime import materialize, scratch_path

LOCATOR_TYPE = "struct<file string, row bigint>"

_PART_FILE = re.compile(r"/part-[^/]*\.parquet$")


def locator() -> Column:
    """Return the ``locator`` column (file path and row index) for a Parquet scan."""
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def build_locator_bitmaps(locators_df: DataFrame) -> DataFrame:
    """Aggregate locators into one ``bitmap`` per ``block`` of rows in a file."""
    return locators_df.groupBy(_bitmap_block_key()).agg(
        F.bitmap_construct_agg(_bitmap_bit_position()).alias("bitmap")
    )


def with_membership_flag(
    df: DataFrame, flag_col: str, bitmaps_df: DataFrame
) -> DataFrame:
    """Add a boolean column indicating whether each row's ``locator`` is set in the bitmaps."""
    byte = F.substring(
        "bitmap", F.shiftright(_bitmap_bit_position(), 3).cast("int") + 1, 1
    )
    is_set = (
        F.getbit(
            F.conv(F.hex(byte), 16, 10).cast("int"),
            (_bitmap_bit_position() % 8).cast("int"),
        )
        == 1
    )
    # Blocks are bounded in size, so there is no need to scan the input for hot keys.
    joined_df = Lookup(bitmaps_df, "block", traffic=bitmaps_df).join(
        df.select("*", _bitmap_block_key()), "left"
    )
    return joined_df.select(
        *df.columns, F.coalesce(is_set, F.lit(False)).alias(flag_col)
    )


def read_excluding_rows(source_path: str, excluded_df: DataFrame) -> DataFrame:
    """Read all columns of a Parquet file or directory, excluding rows at the given locators."""
    df = excluded_df.sparkSession.read.parquet(source_path)
    df = df.select(F.struct("*").alias("document"), locator())
    flagged_df = with_membership_flag(
        df, "dropped", materialize(build_locator_bitmaps(excluded_df))
    )
    return flagged_df.filter("NOT dropped").select("document.*")


def ensure_parquet_source(docs_df: DataFrame) -> str:
    """Return a Parquet directory containing the documents, writing a scratch copy if needed.

    The source directory is reused if the DataFrame is a plain scan of it. A scratch copy preserves
    column order, but only ``doc_id`` and ``text`` keep their names.
    """
    spark = docs_df.sparkSession
    files = set(docs_df.inputFiles())
    directories = {posixpath.dirname(unquote(file)) for file in files}
    is_plain_scan = (
        docs_df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    )
    if is_plain_scan and len(directories) == 1 and all(map(_PART_FILE.search, files)):
        source_df = spark.read.parquet(directory := directories.pop())
        matches_source = (
            set(source_df.inputFiles()) == files and source_df.dtypes == docs_df.dtypes
        )
        if matches_source and "_metadata" not in docs_df.columns:
            return directory
    directory = scratch_path(spark)
    required_cols = ("doc_id", "text")
    col_names = (
        name if name in required_cols else f"column_{i}"
        for i, name in enumerate(docs_df.columns)
    )
    docs_df.toDF(*col_names).write.parquet(directory)
    return directory


# Spark's bitmap functions are 1-based.
def _bitmap_block_key() -> Column:
    bucket = F.bitmap_bucket_number(F.col("locator.row") + 1)
    return F.struct("locator.file", bucket.alias("bucket")).alias("block")


def _bitmap_bit_position() -> Column:
    return F.bitmap_bit_position(F.col("locator.row") + 1)
