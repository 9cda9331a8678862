"""Jobs that write tables: what is stored equals what the job computes, with the rows left out beside it."""

from __future__ import annotations

import uuid

import pytest

from solvolt.plans import charging, reports, solar, stored_results
from solvolt.session import configure, shared_dir
from tests.oracle import assert_same

CASES = [
    (stored_results.hourly_generation, {"hourly_generation": solar.ingest_generation, "quarantine": solar.generation_quarantine}),
    (stored_results.hourly_weather, {"hourly_weather": solar.ingest_weather}),
    (stored_results.hourly_series, {"hourly_series": solar.build_hourly_table}),
    (stored_results.modelled_hours, {"modelled_hours": solar.exclude_blocked_hours, "blocked_hour_matches": solar.blocked_hour_matches}),
    (stored_results.training_profile, {"training_profile": solar.training_seasonal_profile}),
    (stored_results.training_matrix, {"training_matrix": solar.model_training_matrix}),
    (stored_results.accuracy, {"accuracy": reports.accuracy_report}),
    (stored_results.telemetry, {"telemetry": charging.ingest_charge_log, "resends": charging.charge_log_resends}),
    (stored_results.telemetry_analysis, {"telemetry_analysis": charging.charge_log_analysis}),
    (stored_results.session_summaries, {"session_summaries": charging.charge_session_summary}),
]


@pytest.mark.parametrize("job, tables", CASES, ids=[job.__name__ for job, _ in CASES])
def test_stored_tables_hold_the_whole_result(spark, sf_small, job, tables):
    out = f"{shared_dir(spark)}/results-{uuid.uuid4().hex}"
    returned = job(spark, sf_small, out)
    for name, source in tables.items():
        stored, want = spark.read.parquet(f"{out}/{name}"), source(spark, sf_small)
        assert stored.columns == want.columns
        exact = [name for name, kind in want.dtypes if kind != "double"]
        assert_same(stored, want.toPandas(), exact)
        assert stored.count() > 0
    assert returned.count() == spark.read.parquet(f"{out}/{job.__name__}").count()


def test_shuffle_partitions_stay_small(spark):
    # Sorting and joining hours takes some forty times their compressed size.
    configure(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
