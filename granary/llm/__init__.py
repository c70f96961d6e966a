"""Operators for preparing text corpora: extraction, cleaning, deduplication, packing and storage."""
