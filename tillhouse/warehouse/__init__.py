"""Warehouse storage: table definitions, merge operations and atomic multi-table publication."""
