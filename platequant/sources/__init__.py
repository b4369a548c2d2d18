"""Readers and writers for tables, folders of files and workbooks."""
