"""Storage I/O: input tables, raw text, scratch storage and output tables."""
