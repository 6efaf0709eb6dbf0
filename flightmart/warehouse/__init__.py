"""The on-disk warehouse and its load jobs."""

from flightmart.warehouse.store import PARTITION_COLUMN, TABLE_SCHEMAS, WAREHOUSE_TABLES, Warehouse

__all__ = ["PARTITION_COLUMN", "TABLE_SCHEMAS", "WAREHOUSE_TABLES", "Warehouse"]
