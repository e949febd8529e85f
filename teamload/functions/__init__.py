"""Column expressions: strict parsing, binary-exact rounding, lifecycle and file-name rules."""
