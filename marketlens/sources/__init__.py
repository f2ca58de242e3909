"""Schemas, table loading, raw-file ingest and committed table folders."""

from marketlens.sources.schemas import SCHEMAS, TABLE_NAMES
from marketlens.sources.tables import Tables, bind_by_name, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "bind_by_name", "read_table"]
