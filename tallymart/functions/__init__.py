"""Column expressions for consistent text and timestamp handling across all layers."""
