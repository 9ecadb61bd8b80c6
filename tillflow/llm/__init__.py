"""Operators that prepare text for training language models.

Each operator takes DataFrames, returns a DataFrame and processes texts in full; null text is treated as empty.
`queries` applies the operators to a directory of tables. Nothing outside this package depends on it.
"""
