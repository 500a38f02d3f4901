"""Column expressions for string parsing, decimal arithmetic, dates and binning."""
