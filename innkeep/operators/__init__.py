"""Generic DataFrame operators: ordering, quality checks, constraints, row
changes, audit and access policy.  Column names are arguments, so the
operators work on any schema."""
