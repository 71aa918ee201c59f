"""Operators that clean, filter and mix a text corpus for language-model training."""
