"""Star schema definitions, and full and incremental loads for any declared schema."""
