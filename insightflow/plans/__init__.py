"""End-to-end jobs over the raw tables. Each public job takes ``(spark, base)`` where ``base`` is
the folder holding the raw tables, plus keyword parameters, and returns a DataFrame."""
