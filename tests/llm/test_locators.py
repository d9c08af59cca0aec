import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stillwatch.llm.locators import locator, read_excluding_rows
from stillwatch.operators.joins import BROADCAST_LIMIT_SETTING
from stillwatch.runtime import session_settings
from tests.support import get_physical_plan

ROWS = 70_010


@pytest.fixture
def numbers(tmp_path):
    """Directory with a small Parquet file and one spanning over two blocks in several row groups."""
    for name, values in {
        "large file": range(70_000),
        "small": range(70_000, ROWS),
    }.items():
        table = pa.table({"n": values, "block": values, "locator": values})
        pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=10_000)
    return str(tmp_path)


def read_excluding(spark, directory, condition):
    return read_excluding_rows(
        directory, spark.read.parquet(directory).filter(condition).select(locator())
    )


def test_excludes_exactly_the_specified_rows(spark, numbers, either_join):
    boundary_rows = (0, 7, 8, 32_767, 32_768, 65_536, 70_003)
    remaining = read_excluding(spark, numbers, f"n IN {boundary_rows} OR n % 11 = 3")
    assert remaining.columns == ["n", "block", "locator"]
    expected = [n for n in range(ROWS) if n not in boundary_rows and n % 11 != 3]
    assert sorted(remaining.toArrow()["n"].to_pylist()) == expected


def test_excluding_most_rows_fits_broadcast_limit_and_avoids_shuffle(spark, numbers):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(ROWS // 2)}):
        remaining = read_excluding(spark, numbers, "n > 0")
    assert "hashpartitioning" not in get_physical_plan(remaining)
    assert [row.n for row in remaining.collect()] == [0]
