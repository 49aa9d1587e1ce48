"""Readers, payload screening and decoding, writers and upserts."""
