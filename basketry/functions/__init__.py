"""Column expressions shared by the models: parsing, cleaning, keys and hashes."""
