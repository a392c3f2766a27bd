"""Structured Streaming jobs that update tables incrementally as input files arrive.

Each job takes a stream with a table's declared schema and an output folder, which also stores its
checkpoint. It processes all available data and stops, then resumes from the checkpoint when restarted
with the same folder. The jobs use no watermarks because late data is never dropped.
"""
