"""Distributed training: parameter averaging and full-batch gradient descent."""
