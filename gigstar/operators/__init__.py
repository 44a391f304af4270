"""Reusable DataFrame operators: keep-first, exact quantiles, imputation, text cleaning, lookups,
profiles, constraint checks and size-checked joins. They take column names and know nothing about
the freelance data."""
