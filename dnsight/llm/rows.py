"""Numbers that tell the rows of a table apart, also where ids are missing or repeated.

The column of numbers is marked in its metadata, which Parquet keeps. A column
of the table's own is never taken for it, whatever its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsight.sources.tables import run_dir

MARK = "tells rows apart"


def row_column(table: DataFrame) -> str | None:
    """The name of the column that ``number_rows`` added, if there is one."""
    return next((field.name for field in table.schema if field.metadata.get(MARK)), None)


def number_rows(table: DataFrame) -> DataFrame:
    """``table`` with a different number in each row; write it before joining on that number."""
    name = "_row_number"
    while name.lower() in (column.lower() for column in table.columns):
        name += "_"
    return table.select("*", F.monotonically_increasing_id().alias(name, metadata={MARK: True}))


def numbered(table: DataFrame) -> tuple[DataFrame, str]:
    """``table`` with numbers that every later read finds again, and the name of their column.

    A table that has them already is returned as it is. Any other is written
    once, because a second reading could number its rows differently.
    """
    if not row_column(table):
        path = run_dir(table.sparkSession, "numbered_rows")
        number_rows(table).write.parquet(path)
        table = table.sparkSession.read.parquet(path)
    return table, row_column(table)
