"""The nearest-neighbour join that all searches and recommendations are built on."""
