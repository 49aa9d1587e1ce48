"""Incremental loads on Structured Streaming.

The raw tables are read as append-only file streams.  Each micro-batch is
merged into the versioned silver tables with the same rules as the batch
loads (``foreachBatch``), and the stream's checkpoint records progress so a
restarted job resumes without losing or repeating input files.
"""
