"""Operators that prepare text for language-model training: cleaning, selection and token output."""
