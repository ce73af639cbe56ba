"""Column expressions shared by the jobs: text keys, month arithmetic,
exact rounding and ratio helpers.  All are built-in Spark expressions."""
