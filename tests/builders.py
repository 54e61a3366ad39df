"""Builders for input rows with sensible defaults. All bets, customers and payments in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.schemas import (
    DIMENSIONS,
    INPUT_SCHEMAS,
    MEASURES,
    TEXT,
    Schema,
    to_ddl,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{f"decimal(18,{scale})": pa.decimal128(18, scale) for scale in (2, 4, 6)},
}


def coerce_value(value: object, dtype: str) -> object:
    """Coerce a value to ``dtype``, so tests can write dates and timestamps as strings and decimals as numbers."""
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and dtype != TEXT:
        return (date if dtype == "date" else datetime).fromisoformat(value)
    return value


def make_arrow_table(schema: Schema, rows: Iterable[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    columns = {
        name: [coerce_value(row.get(name), dtype) for row in records]
        for name, dtype in schema.items()
    }
    return pa.table(
        columns, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def make_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def write_tables(directory: Path, **rows: Iterable[Mapping | tuple]) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def leg(bet_id: int = 1, day: str | None = "2025-11-02", **values: object) -> dict:
    """Build a reportable single-leg bet, settled and loaded at noon New York time on ``day``."""
    noon = f"{day or '2025-11-02'} 17:00:00"
    return {
        "bet_id": bet_id,
        "leg_id": 1,
        "source_system": "v2",
        "state_code": "nj",
        "placed_ts": "2025-10-01 12:00:00",
        "settled_ts": noon,
        "settled_day_local": day,
        "updated_ts": noon,
        "bet_status": "c",
        "bet_result": "lost",
        "sport_name": "football",
        "competition_name": "nfl",
        "market_name": "moneyline",
        "event_name": "hawks at gulls",
        "selection_name": "hawks",
        "event_id": 7,
        "market_id": 8,
        "selection_id": 9,
        "event_start_ts": "2025-10-01 13:00:00",
        "bet_type": "straight",
        "price_type_code": "l",
        "leg_numbers": 1,
        "in_play": 0,
        "cashed_out": 0,
        "leg_price": 2,
        "percent_max_bet": 0.05,
        "stake_factor": 1,
        "bet_portion": 1,
        "gross_stake": 10,
        "ggr": 10,
        "user_id": 1,
        "is_test_account": False,
        **values,
    }


def features(bet_id: int = 1, **values: object) -> dict:
    """Build the risk features row that matches ``leg(bet_id)``."""
    return {
        "bet_id": bet_id,
        "leg_id": "1",
        "placed_ts": "2025-10-01 12:00:00",
        "feed": "us",
        **values,
    }


def mart_row(day: str | None, channel: str = "US Online", **values: object) -> dict:
    """Build a daily mart row with null detail columns and every measure set to 1."""
    text_dims = {name: "x" for name, dtype in DIMENSIONS.items() if dtype == TEXT}
    null_details = dict.fromkeys(
        ["selection_name", "event_id", "market_id", "selection_id"]
    )
    periods = {
        "settled_day_local": day,
        "settled_day": day,
        "settled_month": day and f"{day[:8]}01",
    }
    return {
        **text_dims,
        **null_details,
        **periods,
        **dict.fromkeys(MEASURES, 1),
        "channel": channel,
        **values,
    }


def make_deposit(
    deposit_id: int,
    deposit_time: str | datetime = "2024-05-01 12:00:00",
    **values: object,
) -> dict:
    """Build a completed card deposit that matches ``charge(deposit_id)``."""
    return {
        "deposit_id": deposit_id,
        "user_id": 1,
        "deposit_ts": deposit_time,
        "payment_method": "card_gateway",
        "deposit_amount": 100,
        "payment_status": "completed",
        "processor_transaction_id": f"t{deposit_id}",
        **values,
    }


def charge(deposit_id: int, **values: object) -> dict:
    return {
        "transaction_id": f"t{deposit_id}",
        "merchant_account_id": "book_main",
        "requested_amount": 100,
        "instrument_type": "credit_card",
        "card_type": "Visa",
        "transaction_status": "settled",
        **values,
    }
