"""Column expressions: parsing and formatting rules shared by batch and streaming jobs."""
