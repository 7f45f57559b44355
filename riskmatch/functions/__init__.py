"""Column expressions that implement row-level business rules."""
