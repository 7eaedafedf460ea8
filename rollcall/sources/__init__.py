"""Readers and writers for tables, reader logs, snapshot files, dumps and exports."""
