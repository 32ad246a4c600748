"""DataFrame-to-DataFrame analytics operators, grouped by signal and domain."""
