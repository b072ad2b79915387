"""Column expressions: value cleaning, time parsing and the operating rules."""
