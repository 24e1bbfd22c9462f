"""Preparing text corpora for training language models, as Spark jobs over document tables."""
