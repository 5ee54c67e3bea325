"""Column expressions. All except accent folding run in the JVM."""
