"""Column expressions shared by the operators.

Expressions are Spark SQL strings. A vector expression has one term per component, and passing it
to Spark as a single string takes one JVM call instead of several per term.
"""
