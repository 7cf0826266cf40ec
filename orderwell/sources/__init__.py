"""Reading and writing order tables and export files."""
