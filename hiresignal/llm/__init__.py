"""Preparation of text corpora for language models: extraction, de-duplication, filtering, scoring, tokenizing."""
