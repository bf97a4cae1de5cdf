"""Batch jobs. Each public job takes (spark, data_dir) and returns a DataFrame; jobs that
write a table, topic or quarantine also take the folder to write to (a fresh folder under
the session's shared checkpoint folder by default)."""
