"""Preparation of training text for language models.

Every operator takes a DataFrame of texts with an identifier and returns only the columns its
docstring names, so further columns of the input can neither clash nor get lost by accident.
"""
