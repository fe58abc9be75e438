"""Column-level functions: time parsing, text normalisation, rule classifiers.

Each function takes and returns Spark Columns built only from built-in
expressions, so they stay inside whole-stage code generation.
"""
