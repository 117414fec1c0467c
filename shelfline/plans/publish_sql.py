"""Check SQL (DuckDB dialect) for the export and publishing jobs.

Run dates default to the calendar's last day, as in the reports module.
"""

_LAST_DAY = "(SELECT max(cal_dt) FROM retail_calendar)"

AS_OF_FILTER_SQL = f"SELECT * FROM retail_sales WHERE trans_dt <= {_LAST_DAY}"

STORE_ROWS_SQL = "SELECT * FROM retail_store"

SNAPSHOT_EXPORT_COUNTS_SQL = f"""
SELECT 'sales' AS table_name, count(*) AS row_count FROM retail_sales WHERE trans_dt <= {_LAST_DAY}
UNION ALL
SELECT 'inventory', count(*) FROM retail_inventory WHERE cal_dt <= {_LAST_DAY}
UNION ALL SELECT 'calendar', count(*) FROM retail_calendar
UNION ALL SELECT 'product', count(*) FROM retail_product
UNION ALL SELECT 'store', count(*) FROM retail_store
"""

DIMENSION_COUNTS_SQL = """
SELECT 'calendar' AS table_name, count(*) AS row_count FROM retail_calendar
UNION ALL SELECT 'store', count(*) FROM retail_store
UNION ALL SELECT 'product', count(*) FROM retail_product
"""
