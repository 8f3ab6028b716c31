"""Reading the shop tables and writing results: Parquet tables, CSV exports."""
from salescope.sources.tables import read_catalog_tables, read_shop_tables, scan_table, table_path

__all__ = [
    "read_catalog_tables",
    "read_shop_tables",
    "scan_table",
    "table_path",
]
