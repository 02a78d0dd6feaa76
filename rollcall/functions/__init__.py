"""Column expressions shared by the operators (time of day, formatting, dates, signing)."""
