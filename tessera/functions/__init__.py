"""Column-expression builders.  Each returns a native Spark Column, so it runs inside whole-stage
code generation; none is a Python UDF."""
