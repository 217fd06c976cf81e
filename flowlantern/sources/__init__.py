"""Data sources and sinks: table directories, CSV captures, Parquet stores and topics."""
