"""Column expressions shared by the operators: money, dates, line classification and CSV parsing."""
