"""Readers and writers: landed pages, the raw lake, markers, the warehouse, feeds."""
