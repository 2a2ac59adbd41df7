"""Generic DataFrame operators, parameterized by column name and free of clinic-specific logic."""
