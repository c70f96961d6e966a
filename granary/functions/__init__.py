"""Functions of the granary library."""
