"""Operators of the granary library."""
