"""Structured Streaming forms of the pipeline: landing raw topics,
ingestion, per-tracker detectors with state across micro-batches, the live
snapshot and running counts.

The detectors' rules are the batch Column predicates of
:mod:`trackwise.operators.detectors`; only the windowing differs. Keyed
state (a few rows per tracker) is kept per micro-batch on the JVM in small
versioned tables (:mod:`trackwise.streaming.batches`), and every query
checkpoints under the session's shared folder, so it resumes after a stop
without losing or repeating output.
"""
