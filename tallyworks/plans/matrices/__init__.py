"""Sets of integer matrices: row filters, products, distances and clusters."""
