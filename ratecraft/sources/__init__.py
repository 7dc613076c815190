"""Input tables: declared schemas, readers and validation."""
