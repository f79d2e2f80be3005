"""Operators that prepare text, chat, web and vector data for language-model training."""
