"""Column expressions: business dates, route keys, exact rates and text parsing."""
