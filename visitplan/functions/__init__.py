"""Column expressions for day masks, string parsing, random draws, weights and grades."""
