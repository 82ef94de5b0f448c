"""Readers for the raw ticket extracts and the small lookup tables."""

from tixflow.sources.tables import (
    EXPECTED_SOURCE_COLUMNS,
    INCIDENTES_SCHEMA,
    current_tickets,
    read_incidentes,
    read_table,
)

__all__ = ["EXPECTED_SOURCE_COLUMNS", "INCIDENTES_SCHEMA", "current_tickets", "read_incidentes", "read_table"]
