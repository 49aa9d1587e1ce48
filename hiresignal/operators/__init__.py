"""Reusable relational building blocks.

They are written so that a hot key (one value holding a large share of the
rows) does not land whole in one task: de-duplication and group statistics
use hash aggregation with map-side partial aggregation, and per-group top-n
lists are ranked over pre-aggregated (group, value, count) rows.
"""
