"""Column expressions: strict JSON access, numeric guards, seeded random values, typed parameters and echoed values."""
