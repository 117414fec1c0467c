"""Declared schemas of the five retail tables and of the weekly fact.

Column order matters: snapshot files are loaded by position. Readers use
STRING for VARCHAR(n); the declared lengths are enforced when a table is
replaced (see ``sources.catalog``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

TABLES = ("calendar", "inventory", "product", "sales", "store")

SALES_DDL = (
    "trans_id BIGINT, prod_key BIGINT, store_key BIGINT, trans_dt DATE, trans_time INT, "
    "sales_qty DECIMAL(38,2), sales_price DECIMAL(38,2), sales_amt DECIMAL(38,2), "
    "discount DECIMAL(38,2), sales_cost DECIMAL(38,2), sales_mgrn DECIMAL(38,2), "
    "ship_cost DECIMAL(38,2)"
)

INVENTORY_DDL = (
    "cal_dt DATE, store_key BIGINT, prod_key BIGINT, inventory_on_hand_qty DECIMAL(38,2), "
    "inventory_on_order_qty DECIMAL(38,2), out_of_stock_flg INT, waste_qty DECIMAL(38,2), "
    "promotion_flg BOOLEAN, next_delivery_dt DATE"
)

CALENDAR_DDL = (
    "cal_dt DATE, cal_type_desc STRING, day_of_wk_num STRING, day_of_wk_desc STRING, "
    "yr_num INT, wk_num INT, yr_wk_num INT, mnth_num INT, yr_mnth_num INT, qtr_num INT, "
    "yr_qtr_num INT"
)

PRODUCT_DDL = (
    "prod_key BIGINT, prod_name STRING, vol DECIMAL(38,2), wgt DECIMAL(38,2), "
    "brand_name STRING, status_code INT, status_code_name STRING, category_key BIGINT, "
    "category_name STRING, subcategory_key BIGINT, subcategory_name STRING"
)

STORE_DDL = (
    "store_key BIGINT, store_num STRING, store_desc STRING, addr STRING, city STRING, "
    "region STRING, cntry_cd STRING, cntry_nm STRING, postal_zip_cd STRING, "
    "prov_state_desc STRING, prov_state_cd STRING, store_type_cd STRING, "
    "store_type_desc STRING, frnchs_flg BOOLEAN, store_size DECIMAL(19,3), "
    "market_key BIGINT, market_name STRING, submarket_key BIGINT, submarket_name STRING, "
    "latitude DECIMAL(19,6), longitude DECIMAL(19,6)"
)

DDL = {
    "sales": SALES_DDL,
    "inventory": INVENTORY_DDL,
    "calendar": CALENDAR_DDL,
    "product": PRODUCT_DDL,
    "store": STORE_DDL,
}

# Declared VARCHAR(n) lengths of the source tables, in characters.
STRING_LENGTHS = {
    "store": {
        "store_num": 30, "store_desc": 150, "addr": 500, "city": 50, "region": 100,
        "cntry_cd": 30, "cntry_nm": 150, "postal_zip_cd": 10, "prov_state_desc": 30,
        "prov_state_cd": 30, "store_type_cd": 30, "store_type_desc": 150,
        "market_name": 150, "submarket_name": 150,
    },
    "calendar": {"cal_type_desc": 20, "day_of_wk_num": 30},
}

# Columns declared NOT NULL in the source tables.
NOT_NULL = {"calendar": ("cal_dt",)}

WEEKLY_KEY = ("end_day_of_wk", "prod_key", "store_key")

WEEKLY_FACT_DDL = (
    "end_day_of_wk DATE, prod_key BIGINT, store_key BIGINT, total_sales_qty DECIMAL(38,2), "
    "total_sales_amt DECIMAL(38,2), total_sales_cost DECIMAL(38,2), "
    "avg_sales_price DECIMAL(38,2), percentage_store_stock DOUBLE, no_stock_instance BIGINT, "
    "end_week_inventory DECIMAL(38,2), end_week_order_qty DECIMAL(38,2), "
    "total_low_stock_impact BIGINT, potential_low_stock_impact DECIMAL(38,2), "
    "no_stock_impact DECIMAL(38,2), low_stock_instances BIGINT, weeks_of_supply INT"
)


_SIMPLE_TYPES = {
    "BIGINT": LongType(), "INT": IntegerType(), "DATE": DateType(), "STRING": StringType(),
    "BOOLEAN": BooleanType(), "DOUBLE": DoubleType(), "TIMESTAMP": TimestampType(),
}
_COLUMN = re.compile(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?")


def _data_type(name: str, precision: str | None, scale: str | None) -> DataType:
    if name == "DECIMAL":
        return DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def struct_type(ddl: str) -> StructType:
    """The StructType of a flat column list such as ``a BIGINT, b DECIMAL(38,2)``."""
    return StructType([StructField(m.group(1), _data_type(m.group(2), m.group(3), m.group(4)))
                       for m in _COLUMN.finditer(ddl)])


def table_schema(table: str) -> StructType:
    return struct_type(DDL[table])


def column_names(table: str) -> list[str]:
    return [f.name for f in table_schema(table).fields]


WEEKLY_FACT_COLUMNS = [f.name for f in struct_type(WEEKLY_FACT_DDL).fields]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns, in order, cast to their declared types.

    Columns are matched by lower-cased name, so upper-case feed headers work too.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in table_schema(table).fields:
        source = by_lower.get(field.name)
        if source is None:
            raise ValueError(f"the {table} table has no column {field.name}")
        cols.append(F.col(source).cast(field.dataType).alias(field.name))
    return df.select(*cols)
