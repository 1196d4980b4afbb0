"""Column expressions shared by every operator: casts, rule predicates and measures."""
