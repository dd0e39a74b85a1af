"""Column expressions: cleaning rules, keyed randomness, text, math and arrays.

Everything here builds ``pyspark.sql.Column`` objects from built-in
functions, so the work stays inside whole-stage code generation.
"""
