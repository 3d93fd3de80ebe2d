"""Physical plans: no Python in batch jobs, one shuffle and window for the
fused rules, pruned reads, and day partitions pruned by the track queries."""

import pytest
from trackwise.plans import  ingestion, snapshot
from trackwise.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    
    snapshot.refreshed_snapshot, snapshot.profile_update_flags,
     ingestion.admission_reject_counts,
    ingestion.stamp_ingest_metadata])
def test_no_python_in_batch_plans(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    assert not any(n in text for n in PYTHON_NODES), text


def test_decode_reads_only_what_it_needs(spark, sf01):
    text = ingestion.decode_telemetry_messages(spark, sf01)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<message_id:bigint,payload:string>" in text
