"""Operators that prepare text for language-model training: cleaning, de-duplication,
decontamination, language identification and packing of a ``documents`` table."""
