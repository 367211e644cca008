"""Corpus preparation for language-model training: text operators that run as Spark jobs."""
