"""Generic DataFrame operators, independent of the series, mirror and population domains."""
