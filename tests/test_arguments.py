import re

import pytest

from fleetlens.plans.classes import jobs
from tests.builders import write_input_tables, submission
from tests.comparing import to_sorted_rows

DECLARATIONS = [
    ("jobs.Etl", 0, "day", True, False),
    ("jobs.Etl", 1, "day", True, True),
    ("jobs.Etl", 0, "input_path", False, None),
    ("jobs.Etl", 1, "input_path", True, True),
]
LAUNCH_CASES = [
    ("jobs.Etl", [("--input-path", "a"), ("--input-path", "b")], ("READY", None, 1)),
    (
        "jobs.Etl",
        [("--zone", "x"), ("--area", "x")],
        ("UNKNOWN_OPTION", "--zone", None),
    ),
    ("jobs.Etl", [("--day", "1")], ("MISSING_OPTION", "--input-path", None)),
    (
        "jobs.Etl",
        [("--input-path", ""), ("--day", None)],
        ("MISSING_OPTION", "--day", None),
    ),
    ("jobs.Base", [], ("ABSTRACT", None, None)),
    ("jobs.Gone", [("--zone", "x")], ("NO_CLASS", None, None)),
    ("gone.Etl", [], ("NO_MODULE", None, None)),
    ("Etl", [], ("BAD_CLASSPATH", None, None)),
]


def test_launch_validation_writes_bound_arguments_and_quarantines_failures(
    spark, tmp_path
):
    fields = "job_class", "depth", "name", "is_argument", "required"
    data_dir = write_input_tables(
        tmp_path,
        job_classes=[
            {"job_class": "jobs.Etl"},
            {"job_class": "jobs.Base", "is_abstract": True},
        ],
        arg_declarations=[dict(zip(fields, row)) for row in DECLARATIONS],
        submissions=[
            submission(n, classpath=launch[0]) for n, launch in enumerate(LAUNCH_CASES)
        ],
        supplied_args=[
            {"submission_id": n, "pos": pos, "option": option, "value": value}
            for n, launch in enumerate(LAUNCH_CASES)
            for pos, (option, value) in enumerate(launch[1])
        ],
    )
    result_df = jobs.launch_entry_points(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_rows(result_df) == [
        (n, *launch[2]) for n, launch in enumerate(LAUNCH_CASES)
    ]
    bound_df = spark.read.parquet(str(tmp_path / "out/bound_arguments"))
    assert to_sorted_rows(bound_df) == [(0, "--input-path", "b")]
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine/launches"))
    assert to_sorted_rows(quarantined_df) == to_sorted_rows(result_df)[1:]


@pytest.mark.parametrize("repeats", [3, 20_000])
def test_handles_nulls_duplicate_rows_and_repeated_options(spark, tmp_path, repeats):
    arg_rows = [(1, pos, "--a", str(repeats - pos)) for pos in range(repeats)] + [
        (1, None, "--a", "no position"),
        (1, -1, None, "no name"),
        (2, 0, "--z", "first"),
        (2, 1, "--b", None),
        (2, 2, "--z", "last"),
        (None, 0, "--a", "no id"),
        (9, 0, "--a", "no submission"),
    ]
    classpaths = {
        1: "jobs.Etl",
        2: "jobs.Bare",
        3: "jobs.Bare",
        4: None,
        None: "jobs.Etl",
    }
    base_row = {"job_class": "jobs.Etl", "depth": 0, "is_argument": True}
    fields = "submission_id", "pos", "option", "value"
    data_dir = write_input_tables(
        tmp_path,
        job_classes=[{"job_class": "jobs.Etl"}, {"job_class": "jobs.Bare"}],
        arg_declarations=[base_row | {"name": name} for name in ("a", None)],
        submissions=[submission(n, classpath=path) for n, path in classpaths.items()]
        * 2,
        supplied_args=[dict(zip(fields, row)) for row in arg_rows] * 2,
    )
    assert to_sorted_rows(jobs.bind_arguments(spark, data_dir)) == [
        (1, "--a", "1", "BOUND"),
        (1, None, "no name", "UNKNOWN"),
        (1, None, None, "UNSET"),
        (2, "--b", None, "UNKNOWN"),
        (2, "--z", "last", "UNKNOWN"),
        (None, "--a", None, "UNSET"),
        (None, None, None, "UNSET"),
    ]
    assert to_sorted_rows(
        jobs.launch_entry_points(spark, data_dir, str(tmp_path / "out"))
    ) == [
        (1, "READY", None, 1),
        (2, "UNKNOWN_OPTION", "--z", None),
        (3, "READY", None, 0),
        (4, "BAD_CLASSPATH", None, None),
        (None, "READY", None, 0),
    ]
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/bound_arguments"))
    ) == [(1, "--a", "1")]


def test_duplicate_job_classes_do_not_duplicate_bound_arguments(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        job_classes=[
            {"job_class": "jobs.Etl", "is_abstract": flag}
            for flag in (True, False, None)
        ],
        arg_declarations=[
            {"job_class": "jobs.Etl", "depth": 0, "name": "a", "is_argument": True}
        ],
        submissions=[submission(1)],
        supplied_args=[{"submission_id": 1, "pos": 0, "option": "--a", "value": "x"}],
    )
    jobs.launch_entry_points(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/bound_arguments"))
    ) == [(1, "--a", "x")]


def test_equivalent_option_names_merge_without_extra_shuffle(spark, tmp_path, plan_of):
    base_row = {"job_class": "jobs.Etl", "depth": 0, "is_argument": True}
    required_by_name = {
        "a_b": False,
        "a-b": True,
        "c_d": None,
        "c-d": False,
        None: None,
    }
    data_dir = write_input_tables(
        tmp_path,
        arg_declarations=[
            base_row | {"name": n, "required": r} for n, r in required_by_name.items()
        ]
        * 2,
        submissions=[submission(1), submission(2)] * 2,
        supplied_args=[{"submission_id": 2, "pos": 0, "option": "--a-b", "value": "x"}],
    )
    bindings_df = jobs.bind_arguments(spark, data_dir)
    assert not re.search(
        r"hashpartitioning\(job_class#\w+, option", plan_of(bindings_df)
    )
    assert to_sorted_rows(bindings_df) == [
        (1, "--a-b", None, "MISSING"),
        (1, "--c-d", None, "UNSET"),
        (1, None, None, "UNSET"),
        (2, "--a-b", "x", "BOUND"),
        (2, "--c-d", None, "UNSET"),
        (2, None, None, "UNSET"),
    ]
