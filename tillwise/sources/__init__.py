"""Data sources and sinks: table schemas, input directories, CSV files and the warehouse."""
