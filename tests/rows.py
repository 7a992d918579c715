"""Builders for small input tables, with defaults so tests specify only the relevant values."""

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ranktide.schemas import INPUT_SCHEMAS

SHOP = "sc-domain:shop.example"
OTHER_SHOP = "sc-domain:other.example"
MONDAY = date(2026, 1, 12)
THURSDAY = date(2026, 1, 15)
CSV_HEADER = (
    "domain,keyword,country,volume,position,clicks,impressions,ctr,"
    "period_start,period_end,checked_at"
)


def make_morning_timestamp(day: date, seconds: float = 0) -> datetime:
    return datetime.combine(day, time(9)) + timedelta(seconds=seconds)


def make_series_key(keyword: str | None) -> dict:
    return {"domain": SHOP, "keyword": keyword, "country": "fra"}


def store(store_id: int, *keywords: str, **values) -> dict:
    entries = [{"keyword": keyword, "volume": 100} for keyword in keywords]
    return {
        "store_id": store_id,
        "domain": SHOP,
        "country": "fra",
        "keywords": entries,
        **values,
    }


def run(run_id: int, day: date, **values) -> dict:
    return {
        "run_id": run_id,
        "run_date": day,
        "checked_at": make_morning_timestamp(day),
        **values,
    }


def fact(keyword: str | None, position: float | None, day: date, **values) -> dict:
    return {
        **make_series_key(keyword),
        "date": day,
        "device": "MOBILE",
        "impressions": 10,
        "clicks": 1,
        "position": None if position is None else Decimal(f"{position:.2f}"),
        "loaded_at": make_morning_timestamp(day + timedelta(2)),
        **values,
    }


def ranking(keyword: str, position: float, day: date = MONDAY, **values) -> dict:
    return {
        **make_series_key(keyword),
        "volume": 100,
        "position": Decimal(f"{position:.2f}"),
        "clicks": 1,
        "impressions": 10,
        "ctr": Decimal("0.1"),
        "period_start": day - timedelta(10),
        "period_end": day - timedelta(3),
        "checked_at": make_morning_timestamp(day),
        "run_date": day,
        **values,
    }


def make_response(
    lookup_id: int,
    keyword: str,
    at: datetime = make_morning_timestamp(MONDAY),
    **values,
) -> dict:
    body = json.dumps(
        {"rows": [{"clicks": 1, "impressions": 10, "ctr": 0.1, "position": 5}]}
    )
    return {
        "lookup_id": lookup_id,
        "run_id": 1,
        "run_date": at.date(),
        **make_series_key(keyword),
        "volume": 100,
        "checked_at": at,
        "body": body,
        "error": None,
        **values,
    }


def make_csv_line(
    keyword: str,
    position: float,
    day: date = MONDAY,
    volume: int = 100,
    domain: str = SHOP,
) -> str:
    period = f"{day - timedelta(10)},{day - timedelta(3)}"
    return f"{domain},{keyword},fra,{volume},{position:.2f},1,10,10.00,{period},{make_morning_timestamp(day)}"


def make_file_line_rows(file_path: str, *lines: str) -> list[dict]:
    return [
        {"file_path": file_path, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def snapshot(day: date, *lines: str) -> list[dict]:
    return make_file_line_rows(f"collector/rankings_{day}.csv", CSV_HEADER, *lines)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(INPUT_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write every input table to ``output_dir`` as Parquet; omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect ``columns`` in row order as tuples (scalars for one column), with decimals as floats."""
    records = [
        tuple(
            float(row[name]) if isinstance(row[name], Decimal) else row[name]
            for name in columns
        )
        for row in rows.collect()
    ]
    return [row[0] for row in records] if len(columns) == 1 else records


def read_part_files(directory: Path) -> dict[Path, bytes]:
    """Return the contents of all part files under ``directory``, keyed by path."""
    return {path: path.read_bytes() for path in sorted(directory.rglob("part-*"))}
