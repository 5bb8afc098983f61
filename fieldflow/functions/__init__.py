"""Column-expression helpers. All of them build JVM-side expressions."""
