"""Table-level jobs over the collector's event export (``soc_events``).

Each function takes a session and the folder holding the tables and returns a
DataFrame.  They are thin compositions of the operators: cleaning, profiling,
capping and rendering, in the order the preparation job applies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from triagekit.functions.presets import (
    LABEL_COL,
    LABELS,
    LENGTH_SAMPLE_FRACTION,
    MESSAGE_COL,
    SPLIT_NAMES,
    TARGET_PER_CLASS,
)
from triagekit.operators import clean, profile, prompts, render, sampling
from triagekit.plans.tables import read_table
from triagekit.session import fresh_dir
from triagekit.sources import events as event_sources
from triagekit.sources import files

LABEL_REPORT_SCHEMA = StructType([StructField(LABEL_COL, StringType()), StructField("count", LongType())])


def soc_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "soc_events")


def label_answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "label_answers")


def clean_soc_events(spark: SparkSession, root: str) -> DataFrame:
    """Conformed and cleaned events: every later step starts here."""
    return clean.clean_events(clean.conform_schema(soc_events(spark, root)))


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every event's label lower-cased, nothing trimmed."""
    return clean.normalize_label(soc_events(spark, root)).select("event_id", LABEL_COL)


def keep_known_labels(spark: SparkSession, root: str) -> DataFrame:
    """Events whose lower-cased label is benign, suspicious or malicious."""
    df = clean.keep_labels(clean.normalize_label(soc_events(spark, root)))
    return df.select("event_id", LABEL_COL)


def require_message_text(spark: SparkSession, root: str) -> DataFrame:
    """Events with a raw message of at least 20 code points."""
    return clean.require_text(soc_events(spark, root)).select("event_id", MESSAGE_COL)


def collapse_message_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Every event's message with white-space runs collapsed."""
    return clean.collapse_whitespace(soc_events(spark, root)).select("event_id", MESSAGE_COL)


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned event set with the expected columns."""
    return clean_soc_events(spark, root)


def message_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Label and cleaned message length of every clean event."""
    return clean.text_lengths(clean_soc_events(spark, root))


def cleaning_drop_report(spark: SparkSession, root: str) -> DataFrame:
    """How many raw events each cleaning rule removes."""
    return clean.cleaning_drop_report(soc_events(spark, root))


def raw_label_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Each raw label spelling, its count and the clean label it becomes."""
    return clean.raw_label_spellings(soc_events(spark, root))


def conform_event_schema(spark: SparkSession, root: str) -> DataFrame:
    """Legacy events given every expected column, names matched ignoring case."""
    return clean.conform_schema(read_table(spark, root, "legacy_events"))


def union_event_sources(spark: SparkSession, root: str) -> DataFrame:
    """Both exports conformed and stacked by name, each row tagged with its source."""
    cols = ["event_id", LABEL_COL, "action", MESSAGE_COL, "product_name"]
    parts = [
        (name, clean.conform_schema(read_table(spark, root, name)).select(*cols))
        for name in ("soc_events", "legacy_events")
    ]
    return event_sources.union_parts(parts).select("source", *cols)


def _write_and_read_label_report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    path = files.write_report(report, fresh_dir(spark, name))
    return files.read_report(spark, path, LABEL_REPORT_SCHEMA).orderBy(LABEL_COL)


def label_distribution_before(spark: SparkSession, root: str) -> DataFrame:
    """Clean events per label before the cap, written as a CSV report and read back."""
    report = profile.label_distribution(clean_soc_events(spark, root))
    return _write_and_read_label_report(spark, report, "label_distribution_before")


def capped_events(spark: SparkSession, root: str, n: int = TARGET_PER_CLASS,
                  columns: tuple[str, ...] | None = None) -> DataFrame:
    """Clean events capped per label; white space is collapsed on the kept rows only.

    ``columns`` narrows the rows before the cap (the key and label always stay),
    so the cap's de-duplication and window carry only what the caller needs.
    """
    usable = clean.select_usable(clean.conform_schema(soc_events(spark, root)))
    if columns is not None:
        usable = usable.select("event_id", LABEL_COL, *[c for c in columns if c not in ("event_id", LABEL_COL)])
    capped = sampling.cap_via_table(usable, n)
    return clean.collapse_whitespace(capped) if MESSAGE_COL in capped.columns else capped


def label_distribution_after(spark: SparkSession, root: str, n: int = TARGET_PER_CLASS) -> DataFrame:
    """Events per label after the cap, written as a CSV report and read back.

    The cap keeps ``n`` events of a larger label and all of a smaller one, so the
    label sizes say how many are left without drawing them."""
    sizes = profile.label_distribution(clean_soc_events(spark, root))
    left = F.least(F.col("count"), F.lit(n)).cast("bigint")
    report = sizes.withColumn("count", left).where("count > 0")
    return _write_and_read_label_report(spark, report, "label_distribution_after")


def cap_events_per_label(spark: SparkSession, root: str, n: int = TARGET_PER_CLASS) -> DataFrame:
    """Exactly min(n, label size) keyed-random clean events per label."""
    cols = ("event_id", LABEL_COL, MESSAGE_COL, "severity", "suspicion_score")
    return capped_events(spark, root, n, cols).select(*cols)


def assign_splits(spark: SparkSession, root: str, n: int = TARGET_PER_CLASS) -> DataFrame:
    """Capped events sent to train, validation or test by keyed draw."""
    capped = capped_events(spark, root, n, ("event_id", LABEL_COL))
    return sampling.assign_split(capped).select("event_id", LABEL_COL, "split")


def balanced_split_matrix(spark: SparkSession, root: str, n: int = TARGET_PER_CLASS) -> DataFrame:
    """Examples per split and label after capping and splitting, all splits present."""
    split = assign_splits(spark, root, n)
    return profile.split_label_matrix(split, LABELS, splits=SPLIT_NAMES)


def _sampled_lengths(spark: SparkSession, root: str, fraction: float) -> DataFrame:
    """Lengths of a keyed Bernoulli sample; only sampled rows have their white space collapsed."""
    usable = clean.select_usable(clean.conform_schema(soc_events(spark, root)))
    return clean.text_lengths(clean.collapse_whitespace(sampling.sample_fraction(usable, fraction)))


def sample_message_lengths(spark: SparkSession, root: str,
                           fraction: float = LENGTH_SAMPLE_FRACTION) -> DataFrame:
    """A 1% keyed Bernoulli sample of clean-event lengths, written as a CSV report."""
    path = files.write_report(_sampled_lengths(spark, root, fraction), fresh_dir(spark, "message_lengths_sample"))
    schema = "event_id bigint, label_binary string, message_length_chars int"
    return files.read_report(spark, path, schema)


def message_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifty equal-width bins of cleaned message length over all clean events."""
    return profile.length_histogram(message_lengths(spark, root), "message_length_chars")


def sampled_length_histogram(spark: SparkSession, root: str,
                             fraction: float = LENGTH_SAMPLE_FRACTION) -> DataFrame:
    """The 50-bin histogram drawn from the 1% length sample, with each bin's share."""
    sample = _sampled_lengths(spark, root, fraction)
    return profile.length_histogram(sample, "message_length_chars", with_share=True)


def label_counts_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Clean events per vendor, product, message type and label."""
    return profile.counts_by(
        clean_soc_events(spark, root), ["vendor_name", "product_name", "message_type", LABEL_COL]
    )


def score_by_label_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per label, the spread of suspicion_score and label_confidence."""
    return profile.score_profile(clean_soc_events(spark, root))


def message_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate length percentiles per label."""
    return profile.length_quantiles(message_lengths(spark, root), "message_length_chars")


def render_event_input(spark: SparkSession, root: str) -> DataFrame:
    """Each clean event rendered as fifteen ``Caption: value`` lines."""
    df = clean_soc_events(spark, root)
    return df.select("event_id", render.render_lines(df).alias("input"))


def label_response_text(spark: SparkSession, root: str) -> DataFrame:
    """The four-line answer for each clean event's label."""
    df = clean_soc_events(spark, root).select("event_id", LABEL_COL)
    return render.label_response(df, label_answers(spark, root)).select("event_id", LABEL_COL, "output")


def build_instruction_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every clean event as an instruction example, label kept."""
    return render.build_examples(clean_soc_events(spark, root), label_answers(spark, root))


# System message of the serving-time chat prompt.
SERVING_SYSTEM_TEXT = (
    "You are a SOC triage assistant. Classify the security event, rate its risk, "
    "explain the evidence and recommend the next step."
)


def chat_serving_prompts(spark: SparkSession, root: str, system_text: str = SERVING_SYSTEM_TEXT) -> DataFrame:
    """Serving-time chat prompts: system message, the rendered event, assistant marker."""
    df = clean_soc_events(spark, root)
    prompt = prompts.serving_prompt(render.render_lines(df), system_text)
    return df.select("event_id", prompt.alias("prompt"))


def write_report_csv(spark: SparkSession, root: str, n: int = TARGET_PER_CLASS) -> DataFrame:
    """Split counts of the capped, split events written as a CSV report and read back."""
    split = sampling.assign_split(capped_events(spark, root, n, ("event_id", LABEL_COL)))
    path = files.write_report(profile.split_counts(split), fresh_dir(spark, "split_counts"))
    return files.read_report(spark, path, "split string, label_binary string, count bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_U_CAP = "(('0x' || substr(md5('cap:42:' || CAST(event_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0)"
_U_SPLIT = "(('0x' || substr(md5('split:123:' || CAST(event_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0)"
_U_SAMPLE = "(('0x' || substr(md5('sample:42:' || CAST(event_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0)"

# Clean events (the shared start of the queries below).
CLEAN_SQL = clean.CLEAN_EVENTS_SQL

# Clean events per label.
LABEL_DISTRIBUTION_BEFORE_SQL = f"SELECT label_binary, count(*) AS count FROM ({CLEAN_SQL}) GROUP BY 1"

# Events per label after a cap of 50000.
LABEL_DISTRIBUTION_AFTER_SQL = f"SELECT label_binary, least(count(*), 50000) AS count FROM ({CLEAN_SQL}) GROUP BY 1"

# Clean events ranked per label by their keyed cap draw; the first 50000 kept.
CAPPED_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY label_binary ORDER BY {_U_CAP}, event_id) AS _rank
  FROM ({CLEAN_SQL})
) WHERE _rank <= 50000
"""

# The capped events' projected columns.
CAP_EVENTS_PER_LABEL_SQL = f"""
SELECT event_id, label_binary, message_sanitized, severity, suspicion_score FROM ({CAPPED_SQL})
"""

# Capped events with their keyed split.
ASSIGN_SPLITS_SQL = f"""
SELECT event_id, label_binary,
       CASE WHEN {_U_SPLIT} < 0.90 THEN 'train' WHEN {_U_SPLIT} < 0.95 THEN 'validation' ELSE 'test' END AS split
FROM ({CAPPED_SQL})
"""

# Capped, split events per split and label, all three splits present.
BALANCED_SPLIT_MATRIX_SQL = f"""
SELECT s.split,
       count(a.split) FILTER (WHERE a.label_binary = 'benign') AS benign,
       count(a.split) FILTER (WHERE a.label_binary = 'suspicious') AS suspicious,
       count(a.split) FILTER (WHERE a.label_binary = 'malicious') AS malicious
FROM (VALUES ('train'), ('validation'), ('test')) AS s(split)
LEFT JOIN ({ASSIGN_SPLITS_SQL}) a ON a.split = s.split
GROUP BY s.split
"""

# Split counts of the capped events, as written to the CSV report.
WRITE_REPORT_CSV_SQL = f"SELECT split, label_binary, count(*) AS count FROM ({ASSIGN_SPLITS_SQL}) GROUP BY 1, 2"

# Message lengths of clean events.
_LENGTHS_SQL = f"""
SELECT event_id, label_binary, CAST(length(message_sanitized) AS INTEGER) AS message_length_chars FROM ({CLEAN_SQL})
"""

# The keyed 1% sample of message lengths.
SAMPLE_MESSAGE_LENGTHS_SQL = f"SELECT * FROM ({_LENGTHS_SQL}) WHERE {_U_SAMPLE} < 0.01"


def histogram_sql(values_sql: str, column: str, with_share: bool = False) -> str:
    """DuckDB: the 50-bin equal-width histogram of an integer column."""
    share = ", count(b.bin) / any_value(st.n) AS share" if with_share else ""
    return f"""
WITH x AS (SELECT CAST({column} AS BIGINT) AS x FROM ({values_sql}) WHERE {column} IS NOT NULL),
st AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM x),
b AS (SELECT CASE WHEN st.hi = st.lo THEN 25 ELSE least((x.x - st.lo) * 50 // (st.hi - st.lo), 49) END AS bin
      FROM x CROSS JOIN st),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50))
SELECT bins.bin AS bin,
       any_value(CASE WHEN st.hi = st.lo THEN (st.lo - 0.5) + bins.bin * 1.0 / 50
                      ELSE st.lo + bins.bin * CAST(st.hi - st.lo AS DOUBLE) / 50 END) AS lower,
       any_value(CASE WHEN st.hi = st.lo THEN (st.lo - 0.5) + (bins.bin + 1) * 1.0 / 50
                      ELSE st.lo + (bins.bin + 1) * CAST(st.hi - st.lo AS DOUBLE) / 50 END) AS upper,
       count(b.bin) AS count{share}
FROM bins CROSS JOIN st LEFT JOIN b ON b.bin = bins.bin
WHERE st.n > 0
GROUP BY bins.bin
"""


# Fifty bins of cleaned message length over all clean events.
MESSAGE_LENGTH_HISTOGRAM_SQL = histogram_sql(_LENGTHS_SQL, "message_length_chars")

# Fifty bins over the 1% sample, with each bin's share of the sample.
SAMPLED_LENGTH_HISTOGRAM_SQL = histogram_sql(SAMPLE_MESSAGE_LENGTHS_SQL, "message_length_chars", with_share=True)

# Clean events per source and label.
LABEL_COUNTS_BY_SOURCE_SQL = f"""
SELECT vendor_name, product_name, message_type, label_binary, count(*) AS events
FROM ({CLEAN_SQL}) GROUP BY ALL
"""

# Per label, the spread of the two scores.
SCORE_BY_LABEL_PROFILE_SQL = f"""
SELECT label_binary, count(*) AS rows,
       count(suspicion_score) AS score_n, min(suspicion_score) AS score_min,
       max(suspicion_score) AS score_max, avg(suspicion_score) AS score_mean,
       count(label_confidence) AS conf_n, min(label_confidence) AS conf_min,
       max(label_confidence) AS conf_max, avg(label_confidence) AS conf_mean
FROM ({CLEAN_SQL}) GROUP BY label_binary
"""


def render_sql(prefix: str = "") -> str:
    """DuckDB: the fifteen rendered lines of an event row."""
    lines = [
        f"'{caption}: ' || coalesce(CAST({prefix}\"{col}\" AS VARCHAR), '')"
        for caption, col in render.EVENT_CAPTIONS
    ]
    return "(" + " || chr(10) || ".join(lines) + ")"


# Each clean event's rendered input text.
RENDER_EVENT_INPUT_SQL = f"SELECT event_id, {render_sql()} AS input FROM ({CLEAN_SQL})"

# Each clean event's four-line answer.
LABEL_RESPONSE_TEXT_SQL = f"""
SELECT e.event_id, e.label_binary, {render.ANSWER_TEXT_SQL} AS output
FROM ({CLEAN_SQL}) e LEFT JOIN label_answers a ON a.label = e.label_binary
"""

# Each clean event as an instruction example.
BUILD_INSTRUCTION_EXAMPLES_SQL = f"""
SELECT e.event_id, '{render.INSTRUCTION}' AS instruction, {render_sql('e.')} AS input,
       {render.ANSWER_TEXT_SQL} AS output, e.label_binary
FROM ({CLEAN_SQL}) e LEFT JOIN label_answers a ON a.label = e.label_binary
"""

# Serving prompts with the fixed system message.
CHAT_SERVING_PROMPTS_SQL = f"""
SELECT event_id, '<|system|>' || chr(10) || '{SERVING_SYSTEM_TEXT}' || '</s>' || chr(10) || '<|user|>' || chr(10)
       || {render_sql()} || '</s>' || chr(10) || '<|assistant|>' || chr(10) AS prompt
FROM ({CLEAN_SQL})
"""

# Both exports conformed and stacked with their source.
UNION_EVENT_SOURCES_SQL = """
SELECT 'soc_events' AS source, event_id, label_binary, action, message_sanitized, product_name FROM soc_events
UNION ALL
SELECT 'legacy_events' AS source, event_id, label_binary, "Action" AS action, message_sanitized, 'unknown' AS product_name
FROM legacy_events
"""
