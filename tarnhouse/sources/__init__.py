"""Readers and writers for raw files, tables, exports, the catalog and the run log."""
