"""Table schemas, bronze readers, CSV ingest, catalog tables and sinks."""
