"""Operators that prepare text, chats, pages and vectors as training data for language models."""
