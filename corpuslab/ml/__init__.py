"""Spark ML stages for the classifiers: TF-IDF and a random forest for sparse features."""
