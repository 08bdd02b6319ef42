"""Column expressions shared by the board's operators: stamps, noise patterns, labels."""
