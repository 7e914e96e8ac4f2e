"""Column expressions shared by the jobs. Every helper returns a Column and stays JVM-side."""
