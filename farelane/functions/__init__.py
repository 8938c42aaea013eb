"""Row-level rules and formulas, as Spark SQL expressions."""
