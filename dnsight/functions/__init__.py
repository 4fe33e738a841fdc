"""Column expressions used by the analyses; all run inside the JVM."""
