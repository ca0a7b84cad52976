"""Named reports over a root folder of stored tables: ``(spark, root) -> DataFrame``."""
