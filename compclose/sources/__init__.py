"""Declared schemas, typed readers, staging loads and sinks."""

from compclose.sources.schemas import SCHEMAS, RAW_TABLES
from compclose.sources.tables import read_table, Tables

__all__ = ["SCHEMAS", "RAW_TABLES", "read_table", "Tables"]
