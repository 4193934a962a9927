"""Table schemas, loading and writing."""

from storeledger.sources.schemas import SCHEMAS, STORE_TABLES
from storeledger.sources.tables import (
    load_tables,
    read_table,
    unique_rows,
    write_table,
)

__all__ = ["SCHEMAS", "STORE_TABLES", "load_tables", "read_table", "unique_rows", "write_table"]
