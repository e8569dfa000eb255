"""Column expressions shared by the operators: text parsing, time buckets, geometry."""
