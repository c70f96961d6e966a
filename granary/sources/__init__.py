"""Sources of the granary library."""
