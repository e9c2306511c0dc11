"""Operators for preparing the text and vectors of a training corpus."""
