"""Sources and sinks: bronze JSON snapshots, Parquet layers, HTTP pages."""
