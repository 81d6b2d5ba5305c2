"""Published queries: one function per query taking ``(spark, warehouse_dir)``."""
