"""Column expressions: general helpers and the business rules for labels and measures.

Expressions are Spark SQL strings, so analysts can print a rule and reuse it in their own queries. Each rule also
reaches the JVM in a single call, whereas building it from ``Column`` objects takes hundreds.
"""
