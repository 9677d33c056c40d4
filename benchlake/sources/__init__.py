"""Readers and writers for tables, manually maintained config files, result documents, chunk files and logs."""
