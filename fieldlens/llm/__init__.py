"""Text corpus preparation for language-model training.

Every operator takes DataFrames and the names of its input columns. Unless documented otherwise,
it returns each input row with output columns added; an input column with the same name as an
output column is overwritten, and all others pass through. ``jobs`` applies the operators to stored
tables. Nothing outside this package depends on it.
"""
