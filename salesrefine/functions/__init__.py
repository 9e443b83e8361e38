"""Column expressions that parse raw strings into typed values. Invalid input returns null instead of raising."""
