"""Conform and clean raw events.

The cleaning rules run in a fixed order: lower-case the label, keep the three
known labels, require a raw message of at least 20 code points, then collapse
the message's white space.  The length test runs before collapsing, so a message
of twenty spaces survives as a single space.  Everything is a narrow projection
or filter, so the whole chain stays inside one whole-stage-codegen stage and the
``IsNotNull`` predicates reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions.presets import (
    ABSENT_FILL,
    EVENT_COLUMNS,
    KEY_COL,
    LABEL_COL,
    LABELS,
    MESSAGE_COL,
    MIN_MESSAGE_CHARS,
)
from triagekit.functions.text import code_points, collapse_spaces


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def resolve_columns(df: DataFrame, wanted: Sequence[str]) -> dict[str, str | None]:
    """Map each wanted name to the source column that supplies it.

    An exact match wins; otherwise a column whose name equals it ignoring case
    (a legacy ``Action`` supplies ``action``); otherwise None.
    """
    by_lower: dict[str, str] = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    return {w: (w if w in df.columns else by_lower.get(w.lower())) for w in wanted}


def conform_schema(
    df: DataFrame,
    required: Sequence[str] = EVENT_COLUMNS,
    fill: str = ABSENT_FILL,
    keep: Sequence[str] = (KEY_COL,),
) -> DataFrame:
    """Project ``keep`` then ``required`` columns, matched by name ignoring case.

    Present columns keep their values, NULLs and types; a required column the
    source lacks becomes the constant ``fill``.  Other source columns are dropped.
    """
    found = resolve_columns(df, list(keep) + list(required))
    missing_keys = [k for k in keep if found[k] is None]
    if missing_keys:
        raise ValueError(f"key columns not found: {missing_keys}")
    cols = []
    for name in list(keep) + list(required):
        src = found[name]
        cols.append(_quoted(src).alias(name) if src else F.lit(fill).alias(name))
    return df.select(*cols)


def normalize_label(df: DataFrame, col: str = LABEL_COL) -> DataFrame:
    """Lower-case the label text; padding and other characters stay as they are."""
    return df.withColumn(col, F.lower(F.col(col).cast("string")))


def keep_labels(df: DataFrame, col: str = LABEL_COL, allowed: Sequence[str] = LABELS) -> DataFrame:
    """Keep rows whose label is exactly one of ``allowed``; NULL is dropped."""
    return df.where(F.col(col).isin(list(allowed)))


def require_text(df: DataFrame, col: str = MESSAGE_COL, min_chars: int = MIN_MESSAGE_CHARS) -> DataFrame:
    """Keep rows whose text is present and at least ``min_chars`` code points long."""
    return df.where(F.col(col).isNotNull() & (code_points(col) >= min_chars))


def collapse_whitespace(df: DataFrame, col: str = MESSAGE_COL) -> DataFrame:
    """Replace each ASCII white-space run in ``col`` with one space, without trimming."""
    return df.withColumn(col, collapse_spaces(col))


def select_usable(
    df: DataFrame,
    label: str = LABEL_COL,
    message: str = MESSAGE_COL,
    allowed: Sequence[str] = LABELS,
    min_chars: int = MIN_MESSAGE_CHARS,
) -> DataFrame:
    """The row filter of cleaning: label lower-cased and known, raw message long enough.

    The message is left as it is.  Collapsing white space is a per-row rewrite
    that no filter depends on, so jobs that keep only a few rows (a cap, a
    sample) apply it after choosing them and never run the regular expression
    on rows they drop.
    """
    df = normalize_label(df, label)
    df = keep_labels(df, label, allowed)
    return require_text(df, message, min_chars)


def clean_events(
    df: DataFrame,
    label: str = LABEL_COL,
    message: str = MESSAGE_COL,
    allowed: Sequence[str] = LABELS,
    min_chars: int = MIN_MESSAGE_CHARS,
) -> DataFrame:
    """The cleaned event set every later step starts from; repeated rows are kept."""
    return collapse_whitespace(select_usable(df, label, message, allowed, min_chars), message)


def require_event_columns(df: DataFrame, label: str = LABEL_COL, message: str = MESSAGE_COL) -> None:
    """Fail early when the source lacks the label or message column.

    Filling them with a placeholder would silently yield an empty dataset.
    """
    found = resolve_columns(df, [label, message])
    absent = [name for name, src in found.items() if src is None]
    if absent:
        raise ValueError(f"input has no {', '.join(absent)} column; found {df.columns}")


def text_lengths(df: DataFrame, label: str = LABEL_COL, col: str = MESSAGE_COL,
                 out: str = "message_length_chars", keep: Sequence[str] = (KEY_COL,)) -> DataFrame:
    """Project the key, the label and the text length in code points."""
    return df.select(*keep, label, code_points(col).cast("int").alias(out))


DROP_REASONS: tuple[str, ...] = ("bad_label", "null_message", "short_message", "kept")


def drop_reason(label: str = LABEL_COL, message: str = MESSAGE_COL,
                allowed: Sequence[str] = LABELS, min_chars: int = MIN_MESSAGE_CHARS) -> Column:
    """The first cleaning rule that removes a row, or ``kept``."""
    known = F.coalesce(F.lower(F.col(label).cast("string")).isin(list(allowed)), F.lit(False))
    return (
        F.when(~known, F.lit("bad_label"))
        .when(F.col(message).isNull(), F.lit("null_message"))
        .when(code_points(message) < min_chars, F.lit("short_message"))
        .otherwise(F.lit("kept"))
    )


def cleaning_drop_report(df: DataFrame, label: str = LABEL_COL, message: str = MESSAGE_COL) -> DataFrame:
    """Rows removed by each cleaning rule, every reason present.

    One global aggregate of four conditional counts (partial aggregation on each
    task, one tiny final merge), then unpivoted to one row per reason.
    """
    reason = drop_reason(label, message)
    counts = df.select(reason.alias("reason")).agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in DROP_REASONS]
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in DROP_REASONS)
    return counts.selectExpr(f"stack({len(DROP_REASONS)}, {stack}) AS (reason, rows)")


def raw_label_spellings(df: DataFrame, label: str = LABEL_COL, allowed: Sequence[str] = LABELS) -> DataFrame:
    """Each distinct raw label, how often it occurs and the clean label it becomes."""
    lowered = F.lower(F.col("raw_label"))
    return (
        df.select(F.col(label).cast("string").alias("raw_label"))
        .groupBy("raw_label")
        .count()
        .select(
            "raw_label",
            F.col("count").alias("rows"),
            F.when(lowered.isin(list(allowed)), lowered).alias("normalized"),
        )
    )


# Reference SQL (DuckDB) over a soc_events view: the cleaned event set.
CLEAN_EVENTS_SQL = """
SELECT event_id, "timestamp", message_type, vendor_name, product_name, src_ip, dst_ip,
       src_port, dst_port, action, severity,
       regexp_replace(message_sanitized, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS message_sanitized,
       lower(label_binary) AS label_binary, label_confidence, suspicion_score,
       lifecycle_stage, matched_rules
FROM soc_events
WHERE lower(label_binary) IN ('benign', 'suspicious', 'malicious')
  AND message_sanitized IS NOT NULL AND length(message_sanitized) >= 20
"""

# Reference SQL: lower-cased labels of every raw event.
NORMALIZE_LABELS_SQL = "SELECT event_id, lower(label_binary) AS label_binary FROM soc_events"

# Reference SQL: events whose lower-cased label is one of the three known ones.
KEEP_KNOWN_LABELS_SQL = """
SELECT event_id, lower(label_binary) AS label_binary FROM soc_events
WHERE lower(label_binary) IN ('benign', 'suspicious', 'malicious')
"""

# Reference SQL: events with a raw message of at least 20 code points.
REQUIRE_MESSAGE_TEXT_SQL = """
SELECT event_id, message_sanitized FROM soc_events
WHERE message_sanitized IS NOT NULL AND length(message_sanitized) >= 20
"""

# Reference SQL: every raw message with ASCII white-space runs collapsed.
COLLAPSE_MESSAGE_WHITESPACE_SQL = """
SELECT event_id, regexp_replace(message_sanitized, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS message_sanitized
FROM soc_events
"""

# Reference SQL: per clean event, its label and cleaned message length.
MESSAGE_LENGTHS_SQL = f"""
SELECT event_id, label_binary, CAST(length(message_sanitized) AS INTEGER) AS message_length_chars
FROM ({CLEAN_EVENTS_SQL})
"""

# Reference SQL: rows removed by each cleaning rule.
CLEANING_DROP_REPORT_SQL = """
WITH r AS (
  SELECT CASE
    WHEN coalesce(lower(label_binary) IN ('benign', 'suspicious', 'malicious'), false) = false THEN 'bad_label'
    WHEN message_sanitized IS NULL THEN 'null_message'
    WHEN length(message_sanitized) < 20 THEN 'short_message'
    ELSE 'kept' END AS reason
  FROM soc_events
)
SELECT reasons.reason, count(r.reason) AS rows
FROM (VALUES ('bad_label'), ('null_message'), ('short_message'), ('kept')) AS reasons(reason)
LEFT JOIN r ON r.reason = reasons.reason
GROUP BY reasons.reason
"""

# Reference SQL: each distinct raw label spelling, its count and clean form.
RAW_LABEL_SPELLINGS_SQL = """
SELECT label_binary AS raw_label, count(*) AS rows,
       CASE WHEN lower(label_binary) IN ('benign', 'suspicious', 'malicious') THEN lower(label_binary) END AS normalized
FROM soc_events GROUP BY label_binary
"""

# Reference SQL: legacy events given every expected column, matched ignoring case.
CONFORM_LEGACY_EVENTS_SQL = """
SELECT event_id, "timestamp", message_type, vendor_name, 'unknown' AS product_name, src_ip, dst_ip,
       src_port, dst_port, "Action" AS action, severity, message_sanitized, label_binary,
       'unknown' AS label_confidence, suspicion_score, lifecycle_stage, matched_rules
FROM legacy_events
"""
