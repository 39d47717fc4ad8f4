"""Readers and writers for corpora, image files, example datasets, vocabularies and models."""
