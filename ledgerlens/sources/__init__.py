"""Readers and writers: landed tables, the CSV raw zone, the Parquet zones and the catalog."""
