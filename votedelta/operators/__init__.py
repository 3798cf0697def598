"""Generic DataFrame operators: NULL-aware sums, grouped filters, size-checked
broadcast joins, nesting and strict pivots, and grouped least squares."""
