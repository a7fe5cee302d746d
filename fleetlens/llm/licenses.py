"""Detect each file's licence from its text, falling back to the nearest ancestor licence file.

Passages are matched to templates by cosine similarity of sparse TF-IDF vectors of word unigrams
and bigrams. Document frequencies come from the templates, since they are the collection being
searched, so a file's result does not depend on the rest of the corpus. Only paths are shuffled,
never text.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

from fleetlens.llm.batches import sliced_udf
from fleetlens.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from fleetlens.operators.joins import skew_join
from fleetlens.sources.scratch import materialize

UNRECOGNIZED = "NOASSERTION"

# Prefilter: a lowercased passage is scored only if it contains one of these. Every template does.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "cc by",
    "cc-by",
    "cc0",
)

_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser|lib))?$"
)

# Delimiters for splitting text into passages: blocks, comment paragraphs, lines and sentences.
_SPLIT_PATTERNS = (r"\n\s*\n", r"\n[^\w\n]*\n", r"\n", r"\n|(?<=[.!?])\s")


def _count_terms(text: str) -> Counter:
    words = _WORD_PATTERN.findall(text.lower().replace("licence", "license"))
    terms = Counter(words)
    terms.update(zip(words, words[1:]))
    return terms


class TemplateIndex:
    """An inverted index over the normalized TF-IDF vectors of ``templates``, keyed by licence."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        keywords: Sequence[str] = LICENSE_KEYWORDS,
    ) -> None:
        self.cues = keywords
        self.licenses = [name for name, texts in templates.items() for _ in texts]
        term_counts = [
            _count_terms(text) for texts in templates.values() for text in texts
        ]
        doc_freqs = Counter(term for terms in term_counts for term in terms)
        self.unseen_idf = 1 + math.log(1 + len(term_counts))
        self.idf = {
            term: self.unseen_idf - math.log(1 + n) for term, n in doc_freqs.items()
        }
        self.postings = {term: [] for term in doc_freqs}
        for template_id, terms in enumerate(term_counts):
            for term, weight in self._unit_vector(terms).items():
                self.postings[term].append((template_id, weight))

    def _unit_vector(self, terms: Counter) -> dict:
        """Return the L2-normalized TF-IDF vector. Out-of-vocabulary terms only affect the norm."""
        weights = [
            (1 + math.log(n)) * self.idf.get(t, self.unseen_idf)
            for t, n in terms.items()
        ]
        norm = math.hypot(*weights)
        return {
            term: weight / norm
            for term, weight in zip(terms, weights)
            if term in self.idf
        }

    def cosines(self, passage: str) -> list[tuple[str, float]]:
        """Return (licence, cosine similarity) for each template sharing a term with the passage."""
        scores = defaultdict(float)
        for term, weight in self._unit_vector(_count_terms(passage)).items():
            for template_id, template_weight in self.postings[term]:
                scores[template_id] += weight * template_weight
        return [
            (self.licenses[template_id], round(score, 6))
            for template_id, score in scores.items()
        ]

    def best_match(self, lower_text: str, min_score: float) -> tuple[str, float] | None:
        """Return the best (licence, score) for lowercased text, if any; see ``detect_license``."""
        passages = {lower_text}.union(
            *(re.split(pattern, lower_text) for pattern in _SPLIT_PATTERNS)
        )
        candidates = (
            passage for passage in passages if any(kw in passage for kw in self.cues)
        )
        matches = (
            m
            for passage in candidates
            for m in self.cosines(passage)
            if m[1] >= min_score
        )
        return min(
            matches,
            key=lambda m: (m[0] == ALL_RIGHTS_RESERVED, -m[1], m[0]),
            default=None,
        )


def detect_license(
    text: Column, min_score: float = 0.7, index: TemplateIndex | None = None
) -> Column:
    """Return a struct of the ``license`` detected in the text and its ``score``, or null if none.

    Notices appear at the top of files but often at the end of articles, so every block, paragraph,
    line and sentence is scored, as is the full text. The match with the highest cosine similarity
    of at least ``min_score`` is returned, with ties broken by name. Any licence grant takes
    precedence over "all rights reserved", since many open licences begin with that phrase.
    """
    index, lower_text = index or TemplateIndex(), lower(text)
    match_type = pa.struct({"license": pa.string(), "score": pa.float64()})

    def match_batch(texts: pa.Array) -> pa.Array:
        matches = [
            value and index.best_match(value, min_score) for value in texts.to_pylist()
        ]
        return pa.array(matches, match_type)

    has_keyword = greatest(lit(False), *(lower_text.contains(kw) for kw in index.cues))
    return sliced_udf(match_batch, "license string, score double")(
        when(has_keyword, lower_text)
    )


def _license_file_sort_key() -> Column:
    """Return a struct that sorts the preferred licence file first."""
    rank = array_position(lit([ALL_RIGHTS_RESERVED, UNRECOGNIZED]), col("license"))
    sort_cols = [rank.alias("standing"), (-col("score")).alias("shortfall")]
    return struct(*sort_cols, "license", "score", "path")


def _find_nearest_license_files(scanned: DataFrame) -> DataFrame:
    """Find the best licence file in each ``folder``, or else in its nearest ancestor with one."""
    license_files = scanned.filter("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    license_files = license_files.agg(
        F.min(_license_file_sort_key()).alias("inherited")
    )
    depths = sequence(lit(0), size("folder"))
    ancestors = explode(transform(depths, lambda depth: F.slice("folder", 1, depth)))
    folders = (
        scanned.select("folder").dropna().distinct().withColumn("ancestor", ancestors)
    )
    nearest = max_by("inherited", size("ancestor")).alias("inherited")
    return (
        skew_join(folders, license_files, ["ancestor"]).groupBy("folder").agg(nearest)
    )


def scan_licenses(
    files: DataFrame, min_score: float = 0.7, index: TemplateIndex | None = None
) -> DataFrame:
    """Resolve the licence of each file.

    Returns ``doc_id``, ``path``, ``license``, ``score``, ``basis`` and ``license_path`` for each
    input row. ``path`` must be slash-separated and start with a repository identifier. ``basis`` is
    ``license_file`` for files named like LICENSE or COPYING, ``notice`` for other files that
    declare a licence, ``inherited`` if it comes from the licence file at ``license_path``, or
    ``none``, in which case the licence columns are null. A licence file that matches no template
    is reported as ``NOASSERTION`` with score 0 and still overrides those in parent directories.

    Null and empty texts declare no licence, and rows with a null path do not inherit one. IDs may
    be null, and duplicate rows are preserved. Other columns are ignored.
    """
    detected = detect_license(col("text"), min_score, index)
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    folder = regexp_extract_all("path", lit(r"(?<![^/])(?!\./)[^/]+(?=/)"), 0)
    scanned = materialize(
        files.select(
            "doc_id",
            "path",
            folder.alias("folder"),
            is_license_file.alias("is_license_file"),
            coalesce(detected["license"], when(is_license_file, UNRECOGNIZED)).alias(
                "license"
            ),
            coalesce(detected["score"], when(is_license_file, 0.0)).alias("score"),
        )
    )
    basis = (
        when(col("is_license_file"), "license_file")
        .when(col("license").isNotNull(), "notice")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return skew_join(
        scanned, _find_nearest_license_files(scanned), ["folder"], "left"
    ).select(
        "doc_id",
        "path",
        coalesce("license", "inherited.license").alias("license"),
        coalesce("score", "inherited.score").alias("score"),
        basis.alias("basis"),
        expr("IF(license IS NULL, inherited.path, path)").alias("license_path"),
    )
