"""Column expressions for strict JSON parsing, UTC time arithmetic, record validation and keyed hashing."""
