"""Test the job class and option reports with hand-written rows."""

from fleetlens.plans.classes import jobs
from tests.builders import at, submission


def make_declaration(name: str, depth: int, required: bool | None, **overrides) -> dict:
    row = {"job_class": "jobs.Etl", "is_argument": True, "required": required}
    return row | {"name": name, "depth": depth} | overrides


def test_nearest_argument_overrides_all_fields_and_plain_attribute_is_ignored(
    result_of,
):
    declarations = [
        make_declaration("Run_day", 0, None, is_argument=False),
        make_declaration("Run_day", 1, None),
        make_declaration("Run_day", 2, True, tooltip="the day"),
        make_declaration("plain", 0, None, is_argument=False),
    ]
    actual = result_of(jobs.resolve_declarations, arg_declarations=declarations)
    assert actual == [("jobs.Etl", "Run_day", "--Run-day", False, None, 1)]


def test_binds_last_value_even_if_null_or_empty(result_of):
    option_values = [
        ("--a", "x"),
        ("--a", ""),
        ("--b", "x"),
        ("--b", None),
        ("--A", "y"),
    ]
    arg_rows = [
        {"submission_id": submission_id, "pos": pos, "option": option, "value": value}
        for submission_id in (1, 1, 9)
        for pos, (option, value) in enumerate(option_values)
    ]
    required_by_name = {"a": True, "b": False, "c": None, "d_e": False, "d-e": True}
    actual = result_of(
        jobs.bind_arguments,
        submissions=[submission(1, image=None)] * 2 + [submission(2, classpath=None)],
        arg_declarations=[
            make_declaration(name, 0, required)
            for name, required in required_by_name.items()
        ],
        supplied_args=arg_rows,
    )
    assert actual == [
        (1, "--A", "y", "UNKNOWN"),
        (1, "--a", "", "BOUND"),
        (1, "--b", None, "MISSING"),
        (1, "--c", None, "UNSET"),
        (1, "--d-e", None, "MISSING"),
    ]


def test_base_class_counts_own_submissions_once_with_cyclic_inheritance(result_of):
    bases_by_class = {
        "j.Base": None,
        "j.Child": ["j.Base"],
        "j.X": ["j.Y"],
        "j.Y": ["j.X"],
    }
    classpaths = ["j.Base"] * 5 + ["j.X"]
    actual = result_of(
        jobs.base_class_impact,
        job_classes=[
            {"job_class": name, "bases": bases}
            for name, bases in bases_by_class.items()
        ],
        submissions=[
            submission(n, n, classpath=name) for n, name in enumerate(classpaths)
        ]
        * 2,
    )
    assert actual == [
        ("j.Base", 1, 0, 5, at(4)),
        ("j.X", 1, 0, 1, at(5)),
        ("j.Y", 1, 1, 1, at(5)),
    ]
