"""Sources and sinks: JSON Lines, positional CSV, raw feeds, Parquet tables and JSON reports."""
