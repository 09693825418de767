"""Column expressions for dates, text, points and fuzzy matching. All run natively in the JVM."""
