"""Column expressions for timestamps, labels, numeric values and request payloads."""
