"""Readers and writers: raw input tables, delimited text tables and the KML map."""
