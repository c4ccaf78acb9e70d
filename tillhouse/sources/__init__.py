"""Storage I/O for source files, persisted tables, the archive and databases."""
