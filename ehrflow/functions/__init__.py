"""Column expressions and code sets shared by the operators."""
