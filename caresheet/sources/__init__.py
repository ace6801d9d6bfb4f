"""Sources and sinks: typed table readers, relational snapshots, published targets."""

from caresheet.sources.tables import (CLINIC_TABLES, LEAD_SHEET_COLUMNS, SCHEMAS, ClinicTables,
                                      as_date, read_table, table_path)

__all__ = ["CLINIC_TABLES", "LEAD_SHEET_COLUMNS", "SCHEMAS", "ClinicTables", "as_date",
           "read_table", "table_path"]
