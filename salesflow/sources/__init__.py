"""Readers of the ERP extracts: folders, catalogs and file streams."""

from salesflow.sources.tables import MissingTable, SchemaMismatch, Tables, check_schema, invoice_headers

__all__ = ["MissingTable", "SchemaMismatch", "Tables", "check_schema", "invoice_headers"]
