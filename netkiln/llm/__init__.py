"""Text corpus preparation for language-model training: read, filter, deduplicate, search, mix, pack and encode."""
