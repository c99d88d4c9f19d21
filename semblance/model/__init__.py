"""The embedding network: inference, loss, training and model versioning."""
