"""Print DataFrames to the terminal as text tables."""

from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of rows buffered per page. Each page has its own header and column widths.
PAGE_ROWS = 1000


def print_table(df: DataFrame, limit: int | None = None) -> None:
    """Print ``df`` one partition at a time, or up to ``limit`` rows with a notice if truncated."""
    string_df = df.select(
        [F.coalesce(df[name].cast("string"), F.lit("NULL")) for name in df.columns]
    )
    row_iter = (
        string_df.toLocalIterator()
        if limit is None
        else iter(string_df.take(limit + 1))
    )
    pages = batched(islice(row_iter, limit), PAGE_ROWS)
    _print_page(df.columns, next(pages, ()))
    for page in pages:
        _print_page(df.columns, page)
    if limit is not None and next(row_iter, None):
        print(f"only the first {limit} rows are shown\n")


def _print_page(column_names: list[str], page: tuple) -> None:
    widths = [max(map(len, column)) for column in zip(column_names, *page)]
    for row in (column_names, ["-" * width for width in widths], *page):
        print("|", " | ".join(map(str.ljust, row, widths)), "|")
    print()
