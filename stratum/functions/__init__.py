"""Column-level helpers shared by the operators: they return ``Column`` objects."""
