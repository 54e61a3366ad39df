"""Read input tables using their declared schemas."""

from __future__ import annotations

import copy
from collections.abc import Iterable
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallybook.channels import CHANNELS, Channel
from tallybook.functions.expressions import to_select_exprs, is_true, literal
from tallybook.session import run_concurrently
from tallybook.sources.schemas import (
    ACCOUNT_FIELDS,
    INPUT_SCHEMAS,
    LEG_FIELDS,
    SHOP_FIELDS,
    to_ddl,
    validate_schema,
)

# Parquet predicate pushdown does not apply to timestamp_ntz columns. Partitioning a legs table by this column, the UTC
# date of ``updated_ts``, lets a run skip older loads through partition pruning.
LOAD_DATE = "load_date"


class Inputs:
    """Reader for a job's input tables.

    ``source`` is a directory containing ``<table>.parquet``, or ``catalog:<database>`` for catalog tables.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self._folder = source.rstrip("/")
        self._database = (
            source.removeprefix("catalog:") if source.startswith("catalog:") else None
        )
        self._since: date | None = None
        self._before: datetime | None = None

    def loaded(
        self, since: date | None = None, before: datetime | None = None
    ) -> Inputs:
        """Return a copy that filters legs by load time, from ``since`` (inclusive) to ``before`` (exclusive)."""
        filtered_inputs = copy.copy(self)
        filtered_inputs._since, filtered_inputs._before = (
            since or self._since,
            before or self._before,
        )
        return filtered_inputs

    def path(self, name: str) -> str | None:
        """Return the table's Parquet path, or None for a catalog table."""
        return None if self._database else f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if self._database:
            df = self.spark.table(f"{self._database}.{name}")
        else:
            df = self.spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
                self.path(name)
            )
        source_columns = df.columns
        for column in (
            (LOAD_DATE, "updated_ts") if "updated_ts" in INPUT_SCHEMAS[name] else ()
        ):
            if self._since and column in source_columns:
                df = df.filter(f"{column} >= {literal(self._since)}")
            if self._before and column in source_columns:
                df = df.filter(f"{column} < {literal(self._before)}")
        return (
            df
            if source_columns == list(INPUT_SCHEMAS[name])
            else df.selectExpr(*INPUT_SCHEMAS[name])
        )

    def legs(self, channels: Iterable[Channel] = CHANNELS) -> DataFrame:
        """Union the legs of ``channels`` after conforming them to a common schema."""
        return reduce(
            DataFrame.unionByName,
            [conform_legs(self.table(channel.table), channel) for channel in channels],
        )

    def checked(self, *names: str) -> Inputs:
        """Validate the schemas of the named tables so that schema drift is caught before anything is published."""
        run_concurrently(self.spark, *[partial(self._check, name) for name in names])
        return self

    def _check(self, name: str) -> None:
        if self._database:
            df = self.spark.table(f"{self._database}.{name}")
        else:
            df = self.spark.read.parquet(self.path(name))
        validate_schema(name, dict(df.dtypes), INPUT_SCHEMAS[name])


def conform_legs(legs: DataFrame, channel: Channel) -> DataFrame:
    """Conform one channel's legs to the schema shared by all channels.

    Source flags are converted to booleans (only -1 is true), and missing columns are added as typed nulls.
    For retail, redeemed promotions are treated as free bets and ``ggr`` is also used as trading revenue.
    """
    optional_fields = {**ACCOUNT_FIELDS, **SHOP_FIELDS}
    column_exprs = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in optional_fields.items()
        if name not in INPUT_SCHEMAS[channel.table]
    }
    column_exprs.update(
        channel=literal(channel.name),
        in_play=is_true("in_play = -1"),
        cashed_out=is_true("cashed_out = -1"),
        is_profit_boost=is_true(column_exprs.get("is_profit_boost", "is_profit_boost")),
    )
    if channel.has_shops:
        column_exprs.update(
            free_bet="coalesce(promo_redeemed, 0)", trading_revenue="ggr"
        )
    excluded_columns = [
        name
        for name in INPUT_SCHEMAS[channel.table]
        if name in column_exprs or name not in {**LEG_FIELDS, **optional_fields}
    ]
    return legs.selectExpr(
        f"* EXCEPT ({', '.join(excluded_columns)})", *to_select_exprs(column_exprs)
    )
