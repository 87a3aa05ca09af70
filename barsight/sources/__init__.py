"""Readers and writers: landed tables, CSV exchange files, atomic publishing."""
