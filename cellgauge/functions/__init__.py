"""Column expressions for measures, text, time, CSV lines and JSON payloads."""
