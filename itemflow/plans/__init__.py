"""The jobs.  Each public job takes ``(spark, tables_dir)`` plus keyword options and returns a
DataFrame; jobs that write files return what they wrote, read back."""
