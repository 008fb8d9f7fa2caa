"""Price band classifiers: features, training, inference and persistence."""
