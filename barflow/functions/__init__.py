"""Column expressions: built-in Spark functions only, so everything stays
inside whole-stage code generation and works on batch and streaming frames."""
