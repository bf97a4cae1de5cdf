"""Spark jobs that prepare text corpora for training language models: cleaning, deduplication,
filtering, mixing, formatting and vector search. ``feedlake.llm.queries`` has one ready-made job
for each, with production settings."""
