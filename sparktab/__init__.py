"""sparktab: feature preparation, training, evaluation, model registry, serving and drift
monitoring for a tabular binary classifier, as Spark SQL, MLlib and Structured Streaming jobs.

``spec`` declares features; ``functions`` holds column expressions; ``operators`` the
DataFrame operators; ``sources`` tables, files, streams and stored run history; ``plans``
the batch jobs and queries; ``streaming`` the streaming jobs.
"""
