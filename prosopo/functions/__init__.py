"""Column expressions: text cleaning, fuzzy dates, identifiers, names and points.

Everything here returns a :class:`pyspark.sql.Column` built from built-in functions, so it
runs inside whole-stage generated code with no Python in the data path.
"""
