"""Operators that prepare text for language-model training.

Every operator works on a DataFrame with an id and a text column, on whole
texts, and treats a null text as empty unless its docstring says otherwise.
``queries`` applies each of them to a ``documents`` table.
"""
