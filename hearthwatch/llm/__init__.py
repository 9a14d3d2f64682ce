"""Preparing text, chats, pages and embeddings as training data for language models."""
