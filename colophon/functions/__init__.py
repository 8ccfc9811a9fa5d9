"""Column expressions: pure functions from Column to Column, all evaluated in the JVM."""
