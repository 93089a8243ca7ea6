"""Column expressions built from native Spark functions, so whole-stage codegen applies."""
