"""Operators that clean, filter and mix text corpora for language-model training."""
