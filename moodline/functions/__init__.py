"""Column expressions shared by batch and streaming jobs; all run in the JVM."""
