"""User-level operators, one module per family of data work."""
