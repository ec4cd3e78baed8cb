"""Sorted runs: many batches stay few runs, and a batch that was cut short can be added again."""

from conflux.functions.runs import SortedRuns


def numbers(spark, batch):
    return spark.range(10 * batch, 10 * batch + 10).selectExpr("id AS key", f"{batch}L AS batch")


def open_runs(spark, folder):
    return SortedRuns(spark, str(folder), "key long, batch long", "key", buckets=2)


def test_many_batches_stay_few_runs(spark, tmp_path):
    runs = open_runs(spark, tmp_path)
    most = 0
    for batch in range(50):
        runs.merge(batch)
        runs.add(numbers(spark, batch), batch)
        most = max(most, len(runs.before(batch + 1)))
    rows = sorted(r.key for run in runs.before(50) for r in run.collect())
    assert rows == list(range(500))
    assert most <= 3 * runs.fanout  # three levels hold 50 batches


def test_reopened_runs_leave_out_a_batch_that_is_added_again(spark, tmp_path):
    runs = open_runs(spark, tmp_path)
    for batch in range(4):
        runs.add(numbers(spark, batch), batch)
    runs.close()
    (tmp_path / "run-4-4-00000000").mkdir()  # cut short: it has no rows and no mark of success
    again = open_runs(spark, tmp_path)
    assert sum(run.count() for run in again.before(3)) == 30
    again.merge(4)
    assert again.spans(5) == [(0, 3)]
    again.add(numbers(spark, 4), 4)
    assert sum(run.count() for run in again.before(5)) == 50


def test_joins_move_only_the_other_side(spark, tmp_path):
    runs = open_runs(spark, tmp_path)
    run = runs.add(numbers(spark, 0), 0)
    other = numbers(spark, 0).repartition(2, "key").hint("merge")
    plan = other.join(run.hint("merge"), "key", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
