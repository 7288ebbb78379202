"""Source row factories with simple defaults, and helpers for building job inputs. All values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.functions.hours import WEEKDAYS
from starmart.operators.frames import to_struct_type
from starmart.sources.schemas import SCHEMAS

ts = datetime.fromisoformat


def business(business_id: str, **changed) -> dict:
    return {
        "business_id": business_id,
        "name": f"Shop {business_id}",
        "address": "1 Test Row",
        "city": "Testham",
        "state": "XA",
        "postal_code": "00001",
        "latitude": 40.0,
        "longitude": -90.0,
        "stars": 4.0,
        "review_count": 1,
        "categories": "Shops",
        "hours": dict.fromkeys(WEEKDAYS, "9:0-17:0"),
    } | changed


def review(review_id: str, **changed) -> dict:
    return {
        "review_id": review_id,
        "business_id": "b",
        "user_id": "u",
        "date": ts("2019-03-04 12:00:00"),
        "text": "Fine.",
        "funny": 0,
        "stars": 4,
    } | changed


def change(
    change_id: int, op: str, review_id: str, changed_at: str = "2022-01-01", **changed
) -> dict:
    row = {"review_id": review_id} if op == "D" else review(review_id, **changed)
    return {"change_id": change_id, "changed_at": ts(changed_at), "op": op} | row


def tip(**changed) -> dict:
    return {
        "business_id": "b",
        "user_id": "u",
        "compliment_count": "0",
        "date": "2019-03-04 12:00:00",
        "text": "Go early.",
    } | changed


def profile(user_id: str, **changed) -> dict:
    counters = dict.fromkeys(
        ("review_count", "cool", "fans", "funny", "compliment_note"), 1
    )
    base_fields = {
        "user_id": user_id,
        "name": "Sam",
        "average_stars": 3.5,
        "member_since": ts("2015-01-01"),
    }
    return base_fields | counters | changed


def calendar_day(day: date, **changed) -> dict:
    return {
        "a_date": day.isoformat(),
        "is_workday": "Y" if day.isoweekday() < 6 else "N",
        "is_holiday": "N",
        "day_abbrev": f"{day:%a}".upper(),
        "day_of_week": str(day.isoweekday()),
        "month_number": f"{day:%m}",
        "year_full": str(day.year),
        "fiscal_quarter": "2341"[(day.month - 1) // 3],
        "fiscal_year_full": str(day.year + (day.month >= 10)),
    } | changed


def line(line_id: int, text: str | None, delivered_at: str = "2022-01-03") -> dict:
    return {"line_id": line_id, "delivered_at": ts(delivered_at), "line": text}


def arrow_table(schema: str, rows: list[dict] | list[tuple]) -> pyarrow.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or a source table name."""
    arrow_schema = to_arrow_schema(to_struct_type(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Build a DataFrame from a schema and rows, as accepted by ``arrow_table``."""
    return spark.createDataFrame(
        arrow_table(schema, rows), to_struct_type(SCHEMAS.get(schema, schema))
    )


def write_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables as Parquet and return the directory. Unspecified tables are written empty."""
    source_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pyarrow.parquet.write_table(
            arrow_table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def read_rows(source_dir: str, name: str) -> list[dict]:
    """Read one table from a source directory as a list of dicts."""
    return pyarrow.parquet.read_table(f"{source_dir}/{name}.parquet").to_pylist()
