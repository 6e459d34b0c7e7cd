"""Speaker classifiers: model definitions, training, persistence and inference on Spark."""
