"""Readers and writers at the edges of the jobs: tables, topics, archives and JDBC."""
