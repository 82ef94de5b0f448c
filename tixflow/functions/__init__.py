"""Row-level business rules as Spark ``Column`` expressions (no Python UDFs)."""
