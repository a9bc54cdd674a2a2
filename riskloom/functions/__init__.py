"""Column expressions. They work row by row, run no job and stay inside the JVM."""
