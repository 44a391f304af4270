"""Freelance earnings warehouse on Spark: cleaning, star schema, constraint checks and reports."""
