import math
import random
import re
from collections import Counter

import pytest

from fleetlens.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from fleetlens.llm.licenses import (
    UNRECOGNIZED,
    TemplateIndex,
    scan_licenses,
    detect_license,
)
from tests.llm.corpora import documents, generate_text, with_extra_columns

# The copyright holder and the notices around the templates are synthetic test data.
COPYRIGHT_HEADER = "Copyright (c) 2031 Example Collective\nAll rights reserved.\n\n"


def files(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, path string, text string")


def detect_licenses(spark, texts, **options) -> list:
    docs = documents(spark, texts)
    return [
        match
        for (match,) in docs.select(detect_license(docs.text, **options)).collect()
    ]


def test_detects_every_template_standalone_and_in_header_comment(spark):
    cases = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    code = "\n\n" + "total = total + compute(item)\n" * 40
    cases += [
        (name, re.sub("(?m)^", "# ", COPYRIGHT_HEADER + text) + code)
        for name, text in cases
    ]
    matches = detect_licenses(spark, [text for _, text in cases])
    assert [row and row.license for row in matches] == [name for name, _ in cases]


def test_detects_notices_at_any_position_and_ignores_unrelated_mentions(spark):
    rng = random.Random(0)
    cases = {
        f"{generate_text(rng, 100_000)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{generate_text(rng, 90)} Released under the MIT Licence. {generate_text(rng, 90)}": "MIT",
        f"GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{generate_text(rng, 900)}": "GPL-3.0",
        f"{generate_text(rng, 90)}\nAll rights reserved.": ALL_RIGHTS_RESERVED,
        "The driver lost the licence after turning right under the bridge.": None,
        "You need a license to fish here, and the public has rights of way.": None,
    }
    assert [row and row.license for row in detect_licenses(spark, cases)] == list(
        cases.values()
    )


def test_scores_match_dense_tf_idf_cosine_similarity(spark):
    templates = {
        "A": ["use license a a", "license to share"],
        "B": ["share and use license b"],
    }
    texts = ["license a", "b b b share license other words", "license"]

    def count_terms(text: str) -> Counter:
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    template_tfs = [
        (name, count_terms(text))
        for name, variants in templates.items()
        for text in variants
    ]

    def to_unit_tf_idf(vector: Counter) -> dict:
        idf = {
            t: 1 + math.log(4 / (1 + sum(t in tf for _, tf in template_tfs)))
            for t in vector
        }
        weights = {term: (1 + math.log(n)) * idf[term] for term, n in vector.items()}
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    for text, row in zip(
        texts,
        detect_licenses(spark, texts, min_score=0, index=TemplateIndex(templates)),
    ):
        query = to_unit_tf_idf(count_terms(text))
        cosines = [
            (sum(w * query.get(t, 0) for t, w in to_unit_tf_idf(tf).items()), name)
            for name, tf in template_tfs
        ]
        assert (pytest.approx(row.score, abs=1e-6), row.license) == max(cosines)


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    rows = [
        (1, "r/LICENSE", COPYRIGHT_HEADER + TEMPLATES["MIT"][1]),
        (2, "r/src/deep/a.py", "pass"),
        (3, "r/vendor/COPYING.txt", COPYRIGHT_HEADER + TEMPLATES["BSD-3-Clause"][0]),
        (4, "/r//vendor/./x/b.py", None),
        (5, "r/vendor/c.py", "// SPDX-License-Identifier: Apache-2.0"),
        (6, "r/vendored/d.py", ""),
        (7, "r/closed/Licence.md", "Ask us first."),
        (8, "r/closed/license.py", "pass"),
        (9, "other/e.py", "pass"),
        (10, None, "Released under the ISC License"),
        (11, None, None),
        (None, "r/f.py", "pass"),
    ]
    files_df = with_extra_columns(
        files(spark, rows + rows[:2]), "license", "folder", "score", "term"
    )
    licenses_df = scan_licenses(files_df).select(
        "doc_id", "license", "basis", "license_path"
    )
    expected = [
        (1, "MIT", "license_file", "r/LICENSE"),
        (2, "MIT", "inherited", "r/LICENSE"),
        (3, "BSD-3-Clause", "license_file", "r/vendor/COPYING.txt"),
        (4, "BSD-3-Clause", "inherited", "r/vendor/COPYING.txt"),
        (5, "Apache-2.0", "notice", "r/vendor/c.py"),
        (6, "MIT", "inherited", "r/LICENSE"),
        (7, UNRECOGNIZED, "license_file", "r/closed/Licence.md"),
        (8, UNRECOGNIZED, "inherited", "r/closed/Licence.md"),
        (9, None, "none", None),
        (10, "ISC", "notice", None),
        (11, None, "none", None),
        (None, "MIT", "inherited", "r/LICENSE"),
    ]
    assert Counter(map(tuple, licenses_df.collect())) == Counter(
        expected + expected[:2]
    )


def test_license_file_ties_are_broken_alphabetically(spark):
    rows = [
        (1, "LICENSE-MIT", "MIT License"),
        (2, "LICENSE-ISC", "ISC License"),
        (3, "a/b", ""),
    ]
    assert (
        scan_licenses(files(spark, rows)).filter("doc_id = 3").first().license == "ISC"
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).count() == 0
