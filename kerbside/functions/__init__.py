"""Column expressions for strict JSON parsing, cleaning rules, time arithmetic and ride attributes."""
