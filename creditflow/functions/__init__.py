"""Column expressions: the affordability rule, result codes, the payload codec,
seeded hashing and the creation-time shift."""
