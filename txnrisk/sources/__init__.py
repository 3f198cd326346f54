"""Declared schemas, readers for the raw exports and Parquet sinks."""

from txnrisk.sources.schemas import (EXPORT_SCHEMA, FEED_SCHEMA, MODEL_GRID_SCHEMA,
                                     TABLE_SCHEMAS)
from txnrisk.sources.exports import read_table, read_export, read_csv_export, table_path
from txnrisk.sources.sinks import write_parquet, count_data_files

__all__ = ["EXPORT_SCHEMA", "FEED_SCHEMA", "MODEL_GRID_SCHEMA", "TABLE_SCHEMAS",
           "read_table", "read_export", "read_csv_export", "table_path",
           "write_parquet", "count_data_files"]
