"""Column expressions shared by the operators: time buckets, traffic rules, hashing."""
