"""Detect each file's licence from its own notices or the nearest licence file up the directory tree.

Notices are matched to templates by the cosine similarity of sparse TF-IDF vectors over unigrams
and bigrams. Only built-in SQL functions are used, and only the notices, not the files, are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoscope.llm.corpus import DOC_KEY, select_keyed_texts
from thermoscope.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from thermoscope.operators.skew import SPLITS_PER_TASK, task_count
from thermoscope.workspace import materialize

MIN_SIMILARITY = 0.6
MAX_TEMPLATE_CHARS = 4 << 20

# Lowercase word stems used to locate licence notices. They do not restrict which terms are scored.
NOTICE_KEYWORDS = (
    *("licens", "licenc", "copyright", "rights", "public domain", "permi", "distribut"),
    *("software", "warrant", "liab", "damage", "condition"),
)
# Common licence file names, such as LICENSE, COPYING.LESSER or LICENSE-MIT.txt.
LICENSE_FILE_NAME = r"(?i)^((un)?licen[sc]e|copying|copyright)(\.lesser|-[a-z0-9]+([-.][0-9]+)*)?(\.(txt|md|rst))?$"

_MAX_LINES_BETWEEN_KEYWORDS = 2
# Indentation, comment markers and the copyright holder's name make a notice longer than its template.
_LAYOUT_FACTOR = 3
_KEYWORD_PATTERN = f"(?:{'|'.join(NOTICE_KEYWORDS)})"
_COMMENT_BLOCK = (
    r"(?md)^[ \t]*+/\*(?s:.*?)(?:\*/|\z)|(?:^[ \t]*+(?:#|//|--|;|%).*+\n?)++"
)
_SENTENCE_END = r"(?<=[.!?])\s"
_PARAGRAPH_END = r"\n\s*\n"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence for each row of ``files`` (``doc_id, repo, path, text``).

    A file's own licence is the best match among its headers, which may appear anywhere in the text.
    For licence files, the full text and each paragraph are also candidates. A licence grant ranks
    above a bare "all rights reserved"; matches are then ordered by descending similarity and by
    identifier. A file with no match inherits from the best licence file in the nearest enclosing
    directory of its ``repo``. A licence file that matches no template propagates an unknown
    licence, with no fallback to a higher directory.

    ``templates`` are ``(license_id, text)`` pairs, by default ``standard_templates()``. Returns
    ``doc_id, repo, path, license, similarity, origin`` (``own``, ``inherited`` or ``none``) and
    ``license_path``, the file that supplied the licence. A null or empty text has no licence of its
    own, and rows with a null repo or path neither inherit nor propagate one. Duplicate rows each
    get the same result, and empty input gives an empty result.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    location_cols = [
        F.col(name).cast("string").alias(name) for name in ("repo", "path")
    ]
    keyed_files = select_keyed_texts(files, *location_cols).withColumns(
        {
            "folder": F.slice(
                path_parts, 1, F.greatest(F.array_size(path_parts) - 1, F.lit(0))
            ),
            "is_license_file": F.try_element_at(path_parts, F.lit(-1)).rlike(
                LICENSE_FILE_NAME
            ),
        }
    )
    header_matches = _detect_header_licenses(
        keyed_files, templates or standard_templates(), min_similarity
    )
    scanned_files = materialize(
        keyed_files.drop("text").join(header_matches, DOC_KEY, "left")
    )

    has_own_license = F.col("match").isNotNull()
    inherited = F.col("nearest")
    match = F.coalesce("match", inherited.match)
    origin = (
        F.when(has_own_license, "own")
        .when(inherited.isNotNull(), "inherited")
        .otherwise("none")
    )
    return _with_nearest_license_file(scanned_files).select(
        *("doc_id", "repo", "path"),
        match.license.alias("license"),
        (-match.distance).alias("similarity"),
        origin.alias("origin"),
        F.when(has_own_license, F.col("path"))
        .otherwise(inherited.path)
        .alias("license_path"),
    )


def match_templates(
    notices: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Score ``notices`` (``wording_id, wording``) against each template by cosine similarity.

    Returns ``wording_id, license, similarity`` for pairs scoring at least ``min_similarity``. The
    term weight is ``(1 + ln tf) * (1 + ln((1 + n) / (1 + df)))``, where ``df`` is the document
    frequency across the ``n`` templates, so scores are independent of the corpus.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Templates are broadcast, so at most {MAX_TEMPLATE_CHARS} characters."
        )
    idf = 1 + F.log((1 + len(templates)) / (1 + F.coalesce("df", F.lit(0))))
    tfidf = (1 + F.log("tf")) * idf

    templates_df = _build_templates_df(notices.sparkSession, templates)
    templates_df = _term_counts(templates_df, "template_no", "license")
    templates_df = templates_df.withColumn(
        "df", F.count("*").over(Window.partitionBy("term"))
    )
    templates_df = materialize(
        templates_df.withColumn("unit", _l2_normalise(tfidf, "template_no"))
    )
    doc_freqs = F.broadcast(templates_df.select("term", "df").distinct())
    postings = F.broadcast(
        templates_df.select("term", "template_no", "license", "unit")
    )

    terms = _term_counts(notices, "wording_id").join(doc_freqs, "term", "left")
    return (
        terms.select(
            "wording_id", "term", _l2_normalise(tfidf, "wording_id").alias("own_unit")
        )
        .join(postings, "term")
        .groupBy("wording_id", "template_no", "license")
        .agg(F.round(F.sum(F.col("unit") * F.col("own_unit")), 9).alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
        .drop("template_no")
    )


def _detect_header_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return ``DOC_KEY`` and the best ``match``, a struct whose ascending order is best first.

    Notices are deduplicated so that each is scored once. The join back to the files is salted to
    avoid skew, spreading the most common notice across all tasks.
    """
    text_and_paragraphs = F.explode(
        F.array_union(F.array("text"), F.split("text", _PARAGRAPH_END))
    )
    license_files = files.filter("is_license_file").select(
        *DOC_KEY, text_and_paragraphs
    )
    notices = _extract_headers(files, templates).union(license_files)
    join_key_cols = {
        "wording_id": F.md5("wording"),
        "salt": _salt_column(notices, *DOC_KEY),
    }
    notices = materialize(notices.withColumns(join_key_cols))
    distinct_notices = notices.select("wording_id", "wording").distinct()
    match = F.struct(
        (F.col("license") == ALL_RIGHTS_RESERVED).alias("is_reserved"),
        (-F.col("similarity")).alias("distance"),
        "license",
    )
    best_matches = match_templates(distinct_notices, templates, min_similarity).groupBy(
        "wording_id"
    )
    best_matches = best_matches.agg(F.min(match).alias("match"))
    salted_matches = (
        notices.select("wording_id", "salt").distinct().join(best_matches, "wording_id")
    )
    matched = notices.drop("wording").join(salted_matches, ["wording_id", "salt"])
    return matched.groupBy(*DOC_KEY).agg(F.min("match").alias("match"))


def _extract_headers(
    files: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return ``DOC_KEY, wording`` for each candidate licence notice, including all of its lines.

    Candidates are comment blocks that contain a keyword, and spans of lines whose keywords are
    within a maximum gap derived from the templates, regardless of line wrapping. Either may contain
    several notices, so spans of nearby keyword lines and their sentences are also candidates.
    """

    def extract_matches(pattern: str) -> Column:
        return F.regexp_extract_all("text", F.lit(pattern), 0)

    def extract_keyword_spans(gap_pattern: str) -> Column:
        return extract_matches(
            f"(?md)^.*?{_KEYWORD_PATTERN}.*+(?:{gap_pattern}{_KEYWORD_PATTERN}.*+)*+"
        )

    max_gap = max(
        len(gap)
        for _, text in templates
        for gap in re.split(_KEYWORD_PATTERN, text.lower())
    )
    wide_spans = extract_keyword_spans(f"(?s:.{{0,{_LAYOUT_FACTOR * max_gap}}}?)")
    narrow_spans = extract_keyword_spans(
        rf"(?:\n.*+){{0,{_MAX_LINES_BETWEEN_KEYWORDS}}}?\n.*?"
    )
    sentences = F.flatten(
        F.transform(narrow_spans, lambda span: F.split(span, rf"\n|{_SENTENCE_END}"))
    )
    candidates = F.filter(
        F.concat(extract_matches(_COMMENT_BLOCK), wide_spans, narrow_spans, sentences),
        _has_notice_keyword,
    )
    lowercased = files.select(*DOC_KEY, F.lower("text").alias("text")).filter(
        _has_notice_keyword(F.col("text"))
    )
    return lowercased.select(
        *DOC_KEY, F.explode(F.array_distinct(candidates)).alias("wording")
    )


def _with_nearest_license_file(files: DataFrame) -> DataFrame:
    """Add a ``nearest`` column with the ``match`` and ``path`` of the applicable licence file.

    Folders are joined to their ancestor paths, then files are joined to their folder. The joins are
    salted to avoid skew, since a single root or folder may contain a third of all files.
    """
    folder = F.col("folder")
    sort_key = F.struct(F.col("match").isNull().alias("is_unknown"), "match", "path")
    folder_licenses = files.filter("is_license_file").groupBy(
        "repo", folder.alias("ancestor")
    )
    folder_licenses = folder_licenses.agg(F.min(sort_key).alias("grant"))

    files = files.withColumn("salt", _salt_column(files, "path", *DOC_KEY))
    salted_folders = files.select("repo", "folder", "salt").distinct()
    depth = F.explode(F.sequence(F.lit(0), F.array_size(folder)))
    ancestors = salted_folders.drop("salt").distinct().withColumn("depth", depth)
    ancestors = ancestors.withColumns(
        {
            "ancestor": F.slice(folder, 1, F.col("depth")),
            "salt": _salt_column(files, "folder"),
        }
    )
    salted_licenses = ancestors.select("repo", "ancestor", "salt").distinct()
    salted_licenses = salted_licenses.join(folder_licenses, ["repo", "ancestor"])
    nearest = ancestors.join(salted_licenses, ["repo", "ancestor", "salt"]).groupBy(
        "repo", "folder"
    )
    nearest = nearest.agg(F.max_by("grant", "depth").alias("nearest"))
    return files.join(
        salted_folders.join(nearest, ["repo", "folder"]),
        ["repo", "folder", "salt"],
        "left",
    )


def _salt_column(df: DataFrame, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), SPLITS_PER_TASK * task_count(df.sparkSession))


def _has_notice_keyword(text: Column) -> Column:
    return text.rlike(_KEYWORD_PATTERN)


def _build_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    license_ids, texts = (F.lit(list(column)) for column in zip(*templates))
    df = spark.range(1, numPartitions=1).select(
        F.posexplode(texts).alias("template_no", "wording")
    )
    return df.withColumn("license", license_ids[F.col("template_no")])


def _term_counts(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Count unigrams and bigrams per key as ``term, tf``. A number like "2.0" is a single token."""
    words = F.regexp_extract_all(
        F.lower("wording"), F.lit(r"\p{L}+|\p{N}+(?:\.\p{N}+)?"), 0
    )
    bigrams = F.zip_with(
        words,
        F.array_prepend(words, None),
        lambda word, prev: F.concat(prev, F.lit(" "), word),
    )
    terms = texts.select(
        *key_cols, F.explode(F.concat(words, bigrams)).alias("term")
    ).dropna()
    return terms.groupBy(*key_cols, "term").agg(F.count("*").alias("tf"))


def _l2_normalise(weight: Column, vector_id_col: str) -> Column:
    return weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy(vector_id_col))
    )
