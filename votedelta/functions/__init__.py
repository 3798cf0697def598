"""Column expressions: party codes, text rewriting, number parsing, exact
ratios and labels, and Student's t probabilities, all built from Spark SQL
built-ins so they run inside whole-stage code generation."""
