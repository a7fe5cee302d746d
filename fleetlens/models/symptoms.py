"""Extract a failed run's symptom: its container messages with run-specific values masked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat_ws,
    expr,
    lit,
    lower,
    max_by,
    nullif,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetlens.functions.text import stripped
from fleetlens.operators.joins import skew_join

# Waiting reasons that alternate while an image cannot be pulled.
IMAGE_PULL_FAILURES = ("ErrImagePull", "ImagePullBackOff")

# A word is treated as a template parameter if at least MIN_VARIANTS symptoms differ only in that
# word and have at least MIN_WORDS words.
MIN_VARIANTS = 3
MIN_WORDS = 6

# (pattern, replacement) pairs for lowercased text: Python stack frames, quoted names, URLs, and
# decimal or hexadecimal numbers.
_MASKING_RULES = (
    (r"(traceback) \(most recent call last\):\r?\n(?:[ \t][^\n]*\n)*+", "$1: "),
    (r'\n([ \t]*)file "[^"\n]*", line [0-9]+[^\n]*(?:\n\1[ \t][^\n]*)*+', ""),
    (r""""[^"\n]*"|(?<!\w)'[^'\n]*'""", '"*"'),
    (r"(?<=://)\S+", "*"),
    (r"\b(?:0x[0-9a-f]+|(?=[a-f]*[0-9])[0-9a-f]{8}[0-9a-f-]*)\b|[0-9]+", "#"),
)

# Full-line patterns for JVM, Node, Python, Go and native stack frames, matched after masking.
_STACK_FRAME_PATTERNS = (
    r"at (?:new |async )?\S+(?: ?\([^()]*\))?(?: ~?\[.*\])?",
    r"\.\.\. # (?:more|common frames omitted)",
    r"file \S+, line #(?:, in \S+)?",
    r"goroutine # \[.*\]:|\S+\.go:#(?: \+#)?|\S+\.[\w#]+\([#{}?,. ]*\)",
    r"## # in .*",
)
_FRAME_OR_BLANK_PATTERN = f"^(?:{'|'.join(_STACK_FRAME_PATTERNS)})?$"
_ERROR_LINE_PATTERN = r"^(?:traceback|caused by|.*(?:error|exception|fatal|panic)\b)"
_ERROR_NAME_PATTERN = r"error|exception|[A-Z]"


def _summarize_message(message: Column, outline: bool) -> Column:
    """Normalize a message, keeping its first line and any later lines that are not stack frames."""
    text = lower(stripped(message))
    for pattern, replacement in _MASKING_RULES:
        text = regexp_replace(text, pattern, replacement)
    lines = split(regexp_replace(text, r"[^\S\n]+", " "), " ?\n ?")
    lines = F.filter(
        lines, lambda line, i: (i == 0) | ~line.rlike(_FRAME_OR_BLANK_PATTERN)
    )
    if outline:
        lines = F.filter(
            lines, lambda line, i: (i == 0) | line.rlike(_ERROR_LINE_PATTERN)
        )
    return array_join(array_distinct(lines), " / ")


def symptom(outline: bool = False) -> Column:
    """Return the distinct errors of a run's stuck or crashed containers, or else its outcome.

    With ``outline``, keep only each message's first line and the lines that name an error.
    """

    def format_error(state: Column) -> Column:
        reason = when(
            state["reason"].isin(*IMAGE_PULL_FAILURES), IMAGE_PULL_FAILURES[0]
        ).otherwise(coalesce(nullif(state["reason"], lit("Error")), "outcome"))
        return btrim(
            concat_ws(": ", reason, _summarize_message(state["message"], outline)),
            lit(": "),
        )

    state_cols = ("stuck.state.waiting", "crashed.state.terminated")
    errors = coalesce(*(transform(col, format_error) for col in state_cols))
    error_text = array_join(sort_array(array_distinct(errors)), "; ")
    return coalesce(nullif(error_text, lit("")), "outcome")


def generalize_symptoms(cases: DataFrame) -> DataFrame:
    """Merge near-duplicate ``symptom`` values by replacing the word that varies with ``*``.

    Each distinct symptom generates candidate templates with one word masked and takes the one with
    the highest support, which avoids pairwise comparison. Error names are never masked.
    """
    words = split("symptom", " ")
    position = F.col("place")
    maskable_words = (
        cases.select("symptom")
        .distinct()
        .filter(size(words) >= MIN_WORDS)
        .select(
            "symptom", words.alias("words"), posexplode(words).alias("place", "word")
        )
        .filter(~F.col("word").rlike(_ERROR_NAME_PATTERN))
    )
    masked = transform(
        "words", lambda word, i: when(i == position, "*").otherwise(word)
    )
    templates = maskable_words.select(
        "symptom", position, xxhash64(masked).alias("proposal")
    )
    support = (
        templates.groupBy("proposal").count().filter(F.col("count") >= MIN_VARIANTS)
    )
    best_templates = (
        skew_join(templates, support, ["proposal"])
        .groupBy("symptom")
        .agg(max_by(position, struct("count", position)).alias("place"))
        .withColumn("words", words)
        .select("symptom", array_join(masked, " ").alias("general"))
    )
    generalized = skew_join(cases, best_templates, ["symptom"], "left")
    return generalized.withColumn("symptom", coalesce("general", "symptom")).select(
        cases.columns
    )


def impute_symptom_details(cases: DataFrame) -> DataFrame:
    """Replace a ``symptom`` that equals its ``outline`` with the detailed symptom of that outline.

    Applies only if the outline has exactly one detailed symptom, so symptoms with different details
    stay separate.
    """
    details = (
        cases.filter("symptom != outline")
        .groupBy("outline")
        .agg(F.min("symptom").alias("fuller"), F.max("symptom").alias("last"))
        .filter("fuller = last")
    )
    imputed = coalesce(when(expr("symptom = outline"), F.col("fuller")), "symptom")
    joined = skew_join(cases, details, ["outline"], "left")
    return joined.withColumn("symptom", imputed).select(cases.drop("outline").columns)
