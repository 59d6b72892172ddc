"""Finding secrets in text, and linking the parts of multipart credentials. Built-in SQL only.

Some matches are secrets by their shape alone. Others, such as a user name, a host or a short
password, are everywhere in harmless text and matter only together. Those are weak: one is
reported only if a complementary part lies close by in the same scope. A secret is complemented by
an identifier or an endpoint, and either of those by a secret.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.llm.corpus import DOC_KEY, join_decisions, select_keyed_texts
from thermoscope.workspace import materialize

MAX_LINK_DISTANCE_CHARS = 200
REDACTION = "<REDACTED>"

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SCOPE_BREAK = "scope_break"


class CredentialRule(NamedTuple):
    """Matches are the leftmost, non-overlapping ones of ``label + value``; neither captures.

    A match whose value is shorter than ``min_chars`` is dropped. Every match contains one of the
    ``hints``, if there are any, so that texts without them need not be searched.
    """

    kind: str
    role: str
    is_weak: bool
    label: str
    value: str
    min_chars: int = 1
    hints: tuple[str, ...] = ()


def _make_assignment_rule(kind: str, role: str, names: str) -> CredentialRule:
    """A weak rule for a value that is assigned to one of the names, or to one like ``db_name``."""
    label = rf"(?<![A-Za-z])(?i:{names}){_ASSIGNMENT_PATTERN}"
    return CredentialRule(kind, role, True, label, r"""[^\s"',;<>]+""", 1, (":", "="))


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_STRONG_LABEL_PATTERN = (
    f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}"
)
_URL_SCHEME_PATTERN = r"(?<![A-Za-z0-9+.-])[a-z][a-z0-9+.-]{1,20}://"

# The shapes of credentials. Spans that start at the same place are listed in this order.
RULES = (
    CredentialRule(
        "assign",
        SECRET,
        False,
        _STRONG_LABEL_PATTERN,
        "[A-Za-z0-9+/_.=-]+",
        6,
        (":", "="),
    ),
    CredentialRule("access", IDENTIFIER, False, "", "AKIA[A-Z0-9]{16,}", 20, ("AKIA",)),
    CredentialRule("hex", SECRET, False, "", "[0-9a-f]{24,}", 24),
    CredentialRule(
        "key", SECRET, True, "(?<![A-Za-z0-9/+])", "[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
    ),
    CredentialRule(
        "url_password", SECRET, True, r"://[^\s/:@]+:", r"[^\s/@<>]+(?=@)", 1, ("://",)
    ),
    _make_assignment_rule(
        "password", SECRET, "pass(?:word|wd|phrase)?|pwd|secret|token|key|pin"
    ),
    _make_assignment_rule(
        "user", IDENTIFIER, "user(?:_?name)?|login|uid|(?:client|key|app|account)_?id"
    ),
    _make_assignment_rule("host", ENDPOINT, "host(?:name)?|server|endpoint"),
    CredentialRule(
        "url", ENDPOINT, True, "", rf"""{_URL_SCHEME_PATTERN}[^\s"'<>]+""", 1, ("://",)
    ),
)

# A scope ends at a blank line, at a line "---", and before a section heading such as "[staging]".
_SCOPE_BREAK_RULE = CredentialRule(
    "", SCOPE_BREAK, True, "", r"\n[ \t\r]*+(?:---|\[[^\]\n]+\])?[ \t\r]*+(?=\n)"
)


def find_secrets(
    docs: DataFrame, link_chars: int = MAX_LINK_DISTANCE_CHARS
) -> DataFrame:
    """One row for each strong match of ``RULES``, and for each weak one that is linked.

    Two parts are linked if their roles are complementary, they start in the same scope, and at
    most ``link_chars`` characters that belong to no match lie between them. So a long token does
    not separate the parts around it. Returns ``doc_id, text_hash, rule_no, kind, role, is_weak,
    is_linked`` and the code point offsets ``start, value_start, end`` of the whole match, end
    exclusive. Null and empty texts have no matches, rows equal in id and text are reported once,
    and an empty table gives no rows.
    """
    if link_chars < 0:
        raise ValueError("The linking distance cannot be negative.")
    parts = materialize(_extract_credential_parts(select_keyed_texts(docs)))
    identity = [*DOC_KEY, "rule_no", "start"]
    linked = _filter_linked_parts(parts, link_chars).select(
        *identity, F.lit(True).alias("is_linked")
    )
    found = parts.join(linked.distinct(), identity, "left").fillna({"is_linked": False})
    return found.filter(F.col("is_linked") | ~F.col("is_weak")).select(
        *("doc_id", "text_hash", "rule_no", "kind", "role", "is_weak", "is_linked"),
        *("start", "value_start", "end"),
    )


def secrets_by_document(
    docs: DataFrame, link_chars: int = MAX_LINK_DISTANCE_CHARS
) -> DataFrame:
    """Every row's ``doc_id`` and ordered ``spans`` (``start, rule_no, kind, end, is_weak``)."""
    span = F.struct("start", "rule_no", "kind", "end", "is_weak")
    found = find_secrets(docs, link_chars).groupBy("doc_id", "text_hash")
    found = found.agg(F.sort_array(F.array_agg(span)).alias("spans"))
    joined = join_decisions(docs, found, "left", keep=["doc_id"])
    return joined.select("row.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    link_chars: int = MAX_LINK_DISTANCE_CHARS,
    redaction: str = REDACTION,
) -> DataFrame:
    """Every row, with the values of the secrets and identifiers found replaced by ``redaction``.

    Values that overlap or touch are replaced as one. Endpoints, labels such as ``token =`` and all
    other columns stay, except that an ``n_chars`` column follows a changed text.
    """
    values = find_secrets(docs, link_chars).filter(F.col("role") != ENDPOINT)
    document = ["doc_id", "text_hash"]
    earlier = Window.partitionBy(*document).orderBy("value_start", "end")
    covered = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.struct(F.coalesce("covered", F.lit(0)).alias("start"), "value_start")
    begins_cut = F.col("covered").isNull() | (F.col("covered") < F.col("value_start"))
    cuts = (
        values.withColumn("covered", covered)
        .groupBy(*document)
        .agg(
            F.sort_array(F.array_agg(F.when(begins_cut, stretch))).alias("kept"),
            F.max("end").alias("tail_start"),
        )
    )

    text, row = F.col("row.text"), F.col("row")
    kept = F.transform(
        "kept", lambda s: F.substr(text, s.start + 1, s.value_start - s.start)
    )
    redacted = F.concat_ws(redaction, kept, F.substr(text, F.col("tail_start") + 1))
    changed = row.withField("text", redacted)
    if "n_chars" in docs.columns:
        n_chars = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        changed = changed.withField("n_chars", n_chars)
    result = F.when(F.col("kept").isNull(), row).otherwise(changed)
    return (
        join_decisions(docs, cuts, "left").select(result.alias("row")).select("row.*")
    )


def _extract_credential_parts(texts: DataFrame) -> DataFrame:
    """Every match with its offsets, ``scope`` number and ``place``. No text is shuffled.

    The place is the number of characters before the match that belong to no match.
    """
    # Exploding a one-element array keeps the optimizer from copying the searches into the filter.
    matches = F.concat(
        *(_match_lengths(rule, rule_no) for rule_no, rule in enumerate(RULES))
    )
    searched = texts.select("*", F.explode(F.array(matches)).alias("matches"))
    with_breaks = F.concat("matches", _match_lengths(_SCOPE_BREAK_RULE, len(RULES)))
    steps = searched.filter(F.size("matches") > 0).select(
        *DOC_KEY, "doc_id", F.inline(with_breaks)
    )

    def of_rule(field: str) -> Column:
        return F.lit([getattr(rule, field) for rule in (*RULES, _SCOPE_BREAK_RULE)])[
            F.col("rule_no")
        ]

    in_order = Window.partitionBy(*DOC_KEY, "rule_no").orderBy("match_no")
    end = F.sum(F.col("gap_chars") + F.col("match_chars")).over(in_order).cast("int")
    is_break = F.col("role") == SCOPE_BREAK
    by_start = Window.partitionBy(*DOC_KEY).orderBy("start")
    covered = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    n_unmatched = F.greatest(F.col("start") - F.coalesce(covered, F.lit(0)), F.lit(0))
    return (
        steps.distinct()
        .withColumn("end", end)
        .filter(F.col("value_chars") >= of_rule("min_chars"))
        .select(
            *(*DOC_KEY, "doc_id", "rule_no", "end"),
            *(of_rule(field).alias(field) for field in ("kind", "role", "is_weak")),
            (F.col("end") - F.col("match_chars")).alias("start"),
            (F.col("end") - F.col("value_chars")).alias("value_start"),
        )
        .withColumn("scope", F.count_if(is_break).over(by_start))
        .filter(~is_break)
        .withColumn("n_unmatched", n_unmatched)
        .withColumn("place", F.sum("n_unmatched").over(by_start))
        .drop("n_unmatched")
    )


def _match_lengths(rule: CredentialRule, rule_no: int) -> Column:
    """The lengths of each match in ``text``, of its value, and of the gap before it.

    SQL has no function for the offsets of all matches; they are running sums of these lengths.
    """
    text = F.col("text")
    pattern = f"{rule.label}({rule.value})"
    pieces = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), 1).alias("value"),
    )
    lengths = F.transform(
        F.filter(pieces, lambda piece: piece.whole.isNotNull()),
        lambda piece, match_no: F.struct(
            F.lit(rule_no).alias("rule_no"),
            match_no.alias("match_no"),
            F.length(piece.gap).alias("gap_chars"),
            F.length(piece.whole).alias("match_chars"),
            F.length(piece.value).alias("value_chars"),
        ),
    )
    is_hinted = F.lit(not rule.hints)
    for hint in rule.hints:
        is_hinted |= text.contains(hint)
    return F.when(is_hinted & text.rlike(pattern), lengths).otherwise(F.array())


def _filter_linked_parts(parts: DataFrame, link_chars: int) -> DataFrame:
    """The parts that have a complementary one within reach, some of them more than once.

    This is an interval join on cells of places. Complements at one place count once, so a cell
    holds a bounded number of them however long its document is.
    """

    def in_cells(reach: int, is_secret: Column) -> DataFrame:
        first, last = (
            F.floor((F.col("place") + by) / (link_chars + 1)) for by in (-reach, reach)
        )
        return parts.withColumns(
            {"cell": F.explode(F.sequence(first, last)), "side": is_secret}
        )

    meeting = [*DOC_KEY, "scope", "cell", "side"]
    own = in_cells(link_chars, F.col("role") == SECRET).alias("own")
    other = (
        in_cells(0, F.col("role") != SECRET)
        .select(*meeting, "place")
        .distinct()
        .alias("other")
    )
    same_cell = [F.col(f"own.{name}") == F.col(f"other.{name}") for name in meeting]
    gap = F.abs(F.col("own.place") - F.col("other.place"))
    return own.join(other, [*same_cell, gap <= link_chars], "semi")
