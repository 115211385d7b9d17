"""Generic DataFrame operators, parameterized by column names and thresholds."""
