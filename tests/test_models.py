from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import median

from fleetlens.models import forecasts, jobs
from fleetlens.operators.runs import run_outcomes
from fleetlens.operators.submissions import valid_submissions
from fleetlens.sources.fleet import Fleet
from fleetlens.sources.output import Output
from tests.builders import (
    DAY,
    HOUR,
    write_input_tables,
    exited,
    run,
    submission,
    waiting,
)
from tests.comparing import to_sorted_rows

CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)
PREDICTION_JOBS = [
    (jobs.predict_run_failure, "risk"),
    (jobs.predict_run_duration, "predicted_s"),
]


class TestForecasts:
    def test_failure_model_meets_auc_and_calibration_thresholds(
        self, spark, sample_dir, tmp_path
    ):
        predictions_df = jobs.predict_run_failure(spark, sample_dir, str(tmp_path))
        labelled_rows = predictions_df.dropna().collect()
        positive_scores, negative_scores = (
            [row.risk for row in labelled_rows if row.failed is label]
            for label in (True, False)
        )
        assert (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2 > 0.68
        assert np.mean(positive_scores + negative_scores) == pytest.approx(
            len(positive_scores) / len(labelled_rows), abs=0.06
        )

        submissions_df = valid_submissions(Fleet(spark, sample_dir)["submissions"])
        model_store = Output(spark, str(tmp_path / "failure_model"))
        saved_model_scores = dict(
            forecasts.score(submissions_df, model_store).collect()
        )
        assert [
            saved_model_scores[row.submission_id] for row in labelled_rows
        ] == pytest.approx([row.risk for row in labelled_rows])

    def test_duration_model_outperforms_median_baseline_on_holdout(
        self, spark, sample_dir
    ):
        runs_df = run_outcomes(Fleet(spark, sample_dir)["observations"])
        train_df = runs_df.filter(
            (runs_df.outcome == "SUCCEEDED") & (runs_df.decided_at < CUTOFF)
        )
        baseline = np.log1p(train_df.agg(median("elapsed_s")).first()[0])
        labelled_df = jobs.predict_run_duration(spark, sample_dir).dropna()
        actual, predicted = np.log1p(
            np.maximum(to_sorted_rows(labelled_df, "actual_s", "predicted_s"), 0)
        ).T
        assert (
            np.abs(predicted - actual).mean() < 0.7 * np.abs(baseline - actual).mean()
        )

    @pytest.mark.parametrize(("job", "column"), PREDICTION_JOBS)
    def test_holdout_runs_do_not_leak_into_predictions(
        self, spark, odd_tables, odd_dir, tmp_path, job, column
    ):
        submissions = odd_tables["submissions"]
        train_ids = {
            row["submission_id"] for row in submissions if row["submitted_at"] < CUTOFF
        }
        observations = [
            row for row in odd_tables["observations"] if row["run_id"] in train_ids
        ]
        predictions_df = job(
            spark,
            write_input_tables(
                tmp_path, submissions=submissions, observations=observations
            ),
        )
        full_data_predictions = dict(
            to_sorted_rows(job(spark, odd_dir), "submission_id", column)
        )
        assert dict(
            to_sorted_rows(predictions_df, "submission_id", column)
        ) == pytest.approx(full_data_predictions)
        assert full_data_predictions and all(
            0 < value < np.inf for value in full_data_predictions.values()
        )

    @pytest.mark.parametrize(("job", "column"), PREDICTION_JOBS)
    @pytest.mark.parametrize(
        "phases", [[], ["Succeeded"], ["Succeeded", "Succeeded", "Failed"]]
    )
    def test_predicts_with_little_or_no_training_data(
        self, spark, tmp_path, job, column, phases
    ):
        data_dir = write_input_tables(
            tmp_path,
            submissions=[
                *map(submission, range(3)),
                submission(9, 30 * DAY, image="unseen"),
            ],
            observations=[run(n, phase, 0, 60 * n) for n, phase in enumerate(phases)],
        )
        (row,) = job(spark, data_dir).collect()
        assert 0 <= row[column] <= (1 if column == "risk" else 60)


class TestProfiles:
    def test_produces_five_compact_clusters(self, spark, sample_dir):
        columns = "cluster", "run_count", "mean_elapsed_s", "failure_share"
        rows = to_sorted_rows(
            jobs.cluster_application_profiles(spark, sample_dir), *columns
        )
        cluster_ids, run_counts, mean_durations, failure_rates = np.array(rows).T
        features = np.column_stack(
            [np.log(run_counts), np.log1p(mean_durations), failure_rates]
        )
        features = (features - features.mean(0)) / features.std(0)
        assert set(cluster_ids) == set(range(5))
        centroids = np.array(
            [features[cluster_ids == cluster_id].mean(0) for cluster_id in range(5)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
        assert (squared_distances.argmin(1) == cluster_ids).mean() >= 0.95
        assert (
            squared_distances[range(len(rows)), cluster_ids.astype(int)].sum()
            <= (features**2).sum() / 2
        )

    @pytest.mark.parametrize("durations", [[], [5, 5], [5, 5, 900]])
    def test_fewer_points_than_clusters(self, spark, tmp_path, durations):
        observations = [
            run(n, "Succeeded", 0, duration, pod_name=str(n))
            for n, duration in enumerate(durations)
        ]
        result_df = jobs.cluster_application_profiles(
            spark, write_input_tables(tmp_path, observations=observations)
        )
        rows = to_sorted_rows(result_df, "mean_elapsed_s", "cluster")
        assert len(rows) == len(durations)
        assert (
            len(set(rows))
            == len({cluster_id for _, cluster_id in rows})
            == len(set(durations))
        )


class TestIncidents:
    def test_identifies_injected_failure_causes(self, spark, tmp_path):
        submissions = []
        observations = []
        run_ids_by_cause = {}

        def add_run(
            seconds: float, container=None, cause: tuple | None = None, **overrides
        ) -> None:
            n = len(observations)
            pod_fields = {"namespace": overrides.pop("namespace", f"space-{n % 7}")}
            phase = "Failed" if container else "Succeeded"
            submissions.append(
                submission(
                    n, seconds, **pod_fields, **{"image": f"ok:{n % 11}"} | overrides
                )
            )
            pod_fields["pod_name"] = f"a{n % 50}"
            observations.append(
                run(n, phase, seconds, seconds + 9, container, **pod_fields)
            )
            if cause:
                run_ids_by_cause.setdefault(cause, set()).add(n)

        for n in range(600):
            add_run(n * HOUR)
        for n in range(12):
            reason = ["ErrImagePull", "ImagePullBackOff"][n % 2]
            image_pull_error = waiting(reason, 'no answer for "gone:1"')
            add_run(
                n % 2 * 20 * DAY + n * HOUR,
                image_pull_error,
                ("IMAGE", "gone:1", n % 2),
                image="gone:1",
            )
            missing_secret_error = waiting(
                "CreateContainerConfigError", 'no secret called "db"'
            )
            secret_overrides = {"namespace": "space-1", "secrets_csv": "s3,db"}
            add_run(
                n * DAY,
                missing_secret_error,
                ("SECRET", "space-1/db"),
                **secret_overrides,
            )
            add_run(
                n * DAY,
                exited(1, "Error", f"bad row {n}"),
                ("IMAGE", "buggy:2"),
                image="buggy:2",
            )
            connection_error = exited(1, None, f" Lost  link after {n} ms\ntrace {n}")
            add_run(2 * DAY + 60 * n, connection_error, ("HOUR", "2025-03-26 00:00"))
        add_run(
            0,
            exited(137, "OOMKilled"),
            ("APPLICATION", "lonely/a48"),
            namespace="lonely",
        )

        data_dir = write_input_tables(
            tmp_path, submissions=submissions, observations=observations
        )
        actual = {}
        for row in jobs.failure_cause_clusters(
            spark, data_dir, str(tmp_path)
        ).collect():
            actual.setdefault((row.cause_kind, row.cause, row.incident_id), set()).add(
                row.run_id
            )
        assert actual == {
            (*cause[:2], min(run_ids)): run_ids
            for cause, run_ids in run_ids_by_cause.items()
        }
        assert spark.read.parquet(str(tmp_path / "incidents")).count() == len(
            run_ids_by_cause
        )

    def test_clustering_uses_all_message_lines_from_all_containers(
        self, spark, tmp_path
    ):
        # These error messages are synthetic test data.
        def make_traceback_exit(frame_count: int, exception_line: str) -> dict:
            stack_trace = (
                '  File "job.py", line 9, in main\n    raise error\n' * frame_count
            )
            return exited(
                1,
                "Error",
                f"Traceback (most recent call last):\n{stack_trace}{exception_line}",
            )

        sidecar = exited(143, "Error", "terminated", name="proxy")
        cases_by_cause = [
            [
                [make_traceback_exit(2, "KeyError: 'day'")],
                [make_traceback_exit(5, "KeyError: 'region'")],
            ],
            [[make_traceback_exit(2, "ConnectionError: refused")]],
            [
                [exited(2, None, f"disk is full\n{suffix}")]
                for suffix in ("wrote 3 parts", "at a\nat b")
            ],
            [[exited(1, None, "job aborted\nCaused by: java.io.IOException: gone")]],
            [[exited(1, None, "job aborted\nCaused by: java.lang.OutOfMemoryError")]],
            [
                [exited(3, None, f"table {name} is locked by another writer")]
                for name in "abc"
            ],
            [[sidecar, exited(137, "OOMKilled")], [exited(137, "OOMKilled"), sidecar]],
            [[sidecar, exited(4, None, "no input")]],
        ]
        observations = [
            run(10 * cause_index + case_index, "Failed", 0, 9, *containers)
            for cause_index, cases in enumerate(cases_by_cause)
            for case_index, containers in enumerate(cases)
        ]
        data_dir = write_input_tables(
            tmp_path, submissions=[], observations=observations
        )
        result_df = jobs.failure_cause_clusters(spark, data_dir)
        incident_by_run = dict(to_sorted_rows(result_df, "run_id", "incident_id"))
        assert incident_by_run == {
            row["run_id"]: row["run_id"] // 10 * 10 for row in observations
        }

    def test_clustering_uses_message_lines_and_ignores_stack_frames(
        self, spark, tmp_path
    ):
        # These error messages are synthetic test data.
        stack_traces = [
            "",
            "\n\tat a.Job.run(Job.java:7)\n\tat a.Error.of(Native Method)\n\t... 3 more",
            '\n  File "job.py", line 9, in main\n    write(rows)',
            "\n\ngoroutine 1 [running]:\nmain.main()\n\t/app/main.go:12 +0x1d",
        ]
        error_lines = [
            "No space left on device",
            "Permission denied",
            "File is gone",
            "At most one fits",
        ]
        messages = [
            (f"Job aborted{trace}\n{line}", line)
            for line in error_lines
            for trace in stack_traces
        ]
        messages.append(("Job aborted", ""))
        observations = [
            run(n, "Failed", 0, 9, exited(1, None, m))
            for n, (m, _) in enumerate(messages)
        ]
        data_dir = write_input_tables(
            tmp_path, submissions=[], observations=observations
        )
        result_df = jobs.failure_cause_clusters(spark, data_dir)
        assert set(to_sorted_rows(result_df, "run_id", "incident_id", "symptom")) == {
            (
                n,
                n - n % len(stack_traces),
                f"FAILED: job aborted / {line.lower()}".rstrip(" /"),
            )
            for n, (_, line) in enumerate(messages)
        }

    def test_each_failed_run_belongs_to_exactly_one_incident(self, spark, odd_dir):
        runs_df = run_outcomes(Fleet(spark, odd_dir)["observations"])
        failed_df = runs_df.filter("outcome IN ('FAILED', 'FATAL', 'TIMEOUT')")
        assigned_df = jobs.failure_cause_clusters(spark, odd_dir).dropna()
        assert to_sorted_rows(assigned_df, "run_id") == to_sorted_rows(
            failed_df, "run_id"
        )
