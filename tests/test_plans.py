"""Plan checks: no Python in batch plans, pruned scans, the hot channel split."""

from tests.compare import data_dir
from txpulse.plans import history, monitor, risk


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_run_without_python_workers(spark):
    folder = data_dir("sf0.001")
    for df in [monitor.channel_anomalies(spark, folder), monitor.trailing_channel_metrics(spark, folder),
               history.clean_transactions(spark, folder), history.profile_numeric(spark, folder),
               risk.feature_matrix(spark, folder)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = monitor.channel_anomalies(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "transactionvouchernumber" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_trailing_frame_is_partitioned_by_channel_and_bucket(spark):
    plan = _plan(monitor.raw_monitor(spark, data_dir("sf0.001")).per_second)
    assert "_bucket" in plan and "Window" in plan
