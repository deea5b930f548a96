"""Column-level functions: geometry, fixed-point sums and the match clock."""
