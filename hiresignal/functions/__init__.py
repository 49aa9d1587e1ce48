"""Column expressions for the cleaning, classification and scoring rules.

All rules are built from built-in Spark functions so they stay inside
whole-stage code generation; none needs a Python worker.
"""
