"""Readers and writers: declared schemas, racing tables, landed documents, files."""
