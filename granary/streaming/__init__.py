"""Streaming of the granary library."""
