"""Preparing text, web pages, conversations and embeddings for language-model training."""
