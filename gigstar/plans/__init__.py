"""The freelance earnings jobs built from the operators: the fact, reports, quality checks,
calendar, the cleaning run, the warehouse load, and the expected-result SQL used by the tests."""
