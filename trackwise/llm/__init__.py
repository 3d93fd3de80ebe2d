"""Operators for preparing text corpora: tokenising, extraction, duplicate
removal, scoring, mixing and formatting. Each module holds one operator on
DataFrames; ``jobs`` applies them to the stored tables."""
