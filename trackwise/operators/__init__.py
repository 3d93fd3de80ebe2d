"""Operators: per-tracker sequences and windows, detectors, snapshot state,
admission, track queries, table lifecycle and reports."""
