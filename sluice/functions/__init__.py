"""Column expressions shared by the operators: hashing, names, formats, globs, CSV text."""
