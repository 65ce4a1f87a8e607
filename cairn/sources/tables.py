"""Declared schemas for the domain tables and a loader that applies them.

Reading with a declared schema avoids a schema-inference pass over every file footer and
fails fast when a file drifts from the expected types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "employees": _schema(
        ("id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("department", _S),
        ("country", _S), ("team_id", _L), ("pay_detail_id", _L), ("grade", _I), ("salary", _I),
        ("fte_hours", T.DecimalType(4, 2)), ("start_date", _DATE), ("pension_enrol", _B),
    ),
    "teams": _schema(("id", _L), ("name", _S), ("charge_cost", _S)),
    "pay_details": _schema(
        ("id", _L), ("local_account_no", _S), ("local_sort_code", _S), ("iban", _S), ("local_tax_code", _S),
    ),
    "committees": _schema(("id", _L), ("name", _S)),
    "employees_committees": _schema(("employee_id", _L), ("committee_id", _L)),
    "bike_trips": _schema(
        ("bike_id", _L), ("start_time", _TS), ("stop_time", _TS), ("start_station", _L),
        ("start_lat", _D), ("start_long", _D), ("end_station", _L), ("end_lat", _D), ("end_long", _D),
        ("type", _S), ("birth_year", _I), ("gender", _S),
    ),
    "match_rows": _schema(
        ("game_id", _S), ("date", _TS), ("split", _S), ("playoffs", _B), ("game", _I), ("side", _S),
        ("team_name", _S), ("player_name", _S), ("position", _S), ("champion", _S),
        ("ban_1", _S), ("ban_2", _S), ("ban_3", _S), ("ban_4", _S), ("ban_5", _S),
        ("kills", _I), ("deaths", _I), ("assists", _I), ("total_cs", _I), ("minion_kills", _I),
        ("monster_kills", _I), ("winner", _B),
    ),
    "house_sales": _schema(
        ("id", _L), ("date", _TS), ("price", _D), ("bedrooms", _I), ("bathrooms", _D), ("sqft_living", _I),
        ("sqft_lot", _I), ("floors", _D), ("waterfront", _I), ("view", _I), ("condition", _I), ("grade", _I),
        ("sqft_above", _I), ("sqft_basement", _I), ("yr_built", _I), ("yr_renovated", _I), ("zipcode", _S),
        ("lat", _D), ("long", _D), ("sqft_living15", _I), ("sqft_lot15", _I),
    ),
    "juice_purchases": _schema(
        ("Purchase", _S), ("WeekofPurchase", _I), ("StoreID", _I), ("PriceCH", _D), ("PriceMM", _D),
        ("DiscCH", _D), ("DiscMM", _D), ("SpecialCH", _I), ("SpecialMM", _I), ("LoyalCH", _D),
        ("SalePriceMM", _D), ("SalePriceCH", _D), ("PriceDiff", _D), ("Store7", _S), ("PctDiscMM", _D),
        ("PctDiscCH", _D), ("ListPriceDiff", _D), ("STORE", _I),
    ),
    "passengers": _schema(
        ("passenger_id", _L), ("survived", _I), ("pclass", _I), ("name", _S), ("sex", _S), ("age", _D),
        ("sibsp", _I), ("parch", _I), ("ticket", _S), ("fare", _D), ("cabin", _S), ("embarked", _S),
    ),
    "mall_customers": _schema(
        ("customer_id", _L), ("gender", _S), ("age", _I), ("annual_income_k", _I), ("spending_score_1_100", _I),
    ),
    "posts": _schema(
        ("tweet_id", _L), ("created_at", _TS), ("screen_name", _S), ("text", _S), ("source", _S),
        ("is_quote", _B), ("favorite_count", _I), ("retweet_count", _I), ("display_text_width", _I),
        ("hashtags", _S), ("media_type", _S), ("status_url", _S),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a folder of ``<name>.parquet`` files or folders)."""
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``, with its declared schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
