"""Check computed method resolution orders (MROs) against those of real Python classes."""

from random import Random

from fleetlens.operators.classes import resolution_orders
from fleetlens.sources.fleet import Fleet
from tests.builders import make_df


def compute_python_mros(bases_by_class: dict[str, list | None]) -> dict[str, list[str]]:
    classes = {}
    pending = {name: bases or [] for name, bases in bases_by_class.items()}
    while ready := [
        name for name, bases in pending.items() if set(bases) <= classes.keys()
    ]:
        for name in ready:
            try:
                classes[name] = type(
                    name, tuple(classes[base] for base in pending.pop(name)), {}
                )
            except TypeError:
                continue
    return {
        name: [c.__name__ for c in cls.__mro__[:-1]] for name, cls in classes.items()
    }


def assert_matches_python_mro(job_classes_df) -> None:
    bases_by_class = {row.job_class: row.bases for row in job_classes_df.collect()}
    mros = compute_python_mros(bases_by_class)
    assert 0 < len(mros) < len(bases_by_class)
    assert sorted(map(tuple, resolution_orders(job_classes_df).collect())) == [
        (
            (name, True, ",".join(mros[name]), len(mros[name]))
            if name in mros
            else (name, False, None, None)
        )
        for name in sorted(bases_by_class)
    ]


def test_random_and_invalid_hierarchies_match_python_mro():
    rng = Random(5)
    names = [f"tangle.C{n}" for n in range(150)]
    bases_by_class = {
        name: rng.sample(names[:n], min(n, rng.randrange(4)))
        for n, name in enumerate(names)
    }
    bases_by_class |= {
        f"deep.L{n}": [f"deep.L{n - 1}"] if n else None for n in range(70)
    }
    bases_by_class |= {
        "Twice": ["deep.L0", "deep.L0"],
        "Null": ["deep.L0", None],
        "Stray": ["gone.Base"],
        "Heir": ["deep.L3", "Stray"],
        "Itself": ["Itself"],
        "Hen": ["Egg"],
        "Egg": ["Hen"],
        "Chick": ["Hen"],
        "Backwards": ["deep.L0", "deep.L1"],
    }
    rows = [
        {"job_class": name, "bases": bases} for name, bases in bases_by_class.items()
    ]
    assert_matches_python_mro(make_df("job_classes", rows))


def test_sample_fleet_matches_python_mro(spark, sample_dir):
    assert_matches_python_mro(Fleet(spark, sample_dir)["job_classes"])
