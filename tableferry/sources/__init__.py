"""Data sources and sinks: staged CSV files, catalogs and target tables."""
