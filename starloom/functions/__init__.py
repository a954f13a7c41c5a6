"""The business rules that apply to single values, as Column expressions that stay in the JVM."""
