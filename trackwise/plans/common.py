"""Helpers shared by the jobs: table access and fresh output folders."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from trackwise.session import shared_dir
from trackwise.sources.tables import read_table, telemetry_from_events


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracker_events")


def telemetry(spark: SparkSession, root: str) -> DataFrame:
    return telemetry_from_events(events(spark, root))


def fresh_output(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return shared_dir(spark, "trackwise", job, uuid.uuid4().hex)


def stable_output(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for ``job`` that is the same for the same inputs, so that a
    rerun resumes from or rewrites the same versions."""
    key = hashlib.sha1("\u0001".join(inputs).encode()).hexdigest()[:16]
    return shared_dir(spark, "trackwise", job, key)


def content_name(spark: SparkSession, paths: list[str]) -> str:
    """A name for what stored tables hold now: a new, changed or missing file
    gives another one. Only names, sizes and times of the files are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    seen = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", F.unix_micros("modificationTime"))).alias("h")).first()
    return hashlib.sha1(f"{seen.n} {seen.h}".encode()).hexdigest()[:16]
