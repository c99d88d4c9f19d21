"""Image similarity search on Spark: load images, train and index embeddings, and generate recommendations."""

__version__ = "0.1.0"
