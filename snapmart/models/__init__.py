"""Models trained on the loan portfolio and its labels."""
