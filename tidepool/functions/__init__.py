"""Column expressions: record parsing, the intake contract, metric formatting."""
