"""Prepare labelled data, then train, apply, evaluate and monitor neural networks on Spark."""

__version__ = "0.1.0"
