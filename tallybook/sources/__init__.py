"""Data sources and sinks: input tables with declared schemas, catalog tables and delimited files."""
