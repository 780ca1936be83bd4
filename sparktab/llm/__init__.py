"""Operators that prepare text for training language models, each a set of Spark jobs."""
