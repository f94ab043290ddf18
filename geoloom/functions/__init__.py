"""Column expressions: grids, spherical measures and geometry text."""
