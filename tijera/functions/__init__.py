"""Column expressions: times of day, identity check digits, typed-text checks and accent folding."""
