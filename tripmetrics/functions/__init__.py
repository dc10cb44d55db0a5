"""Column expressions for wall-clock timestamps, exact decimal amounts, names and codes."""
