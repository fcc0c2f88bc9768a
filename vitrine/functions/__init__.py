"""Column expressions shared by the jobs: predicates, amounts and text."""
