"""Operators that turn raw documents and embeddings into language-model training data."""
