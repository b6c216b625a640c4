"""Column expressions shared by the operators: paths, dates, events and JSON."""
