"""Column expressions, plus array kernels for the few operations Spark does not provide."""
