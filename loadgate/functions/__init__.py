"""Row-level expressions, built as Spark SQL strings so that rules and loads can share them."""
