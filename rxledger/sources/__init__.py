"""Input tables, fixed file schemas, file scans and sinks."""
