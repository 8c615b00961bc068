"""Reading source tables, incremental change scans and landing/table I/O."""
