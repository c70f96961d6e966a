"""Plans of the granary library."""
