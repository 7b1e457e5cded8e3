"""The security-event preset: expected columns, captions, labels and wording.

The operators take column names and captions as parameters; these constants
are the defaults for labelled security events.
"""

from __future__ import annotations

# Columns every raw event is expected to carry, in declaration order.
EVENT_COLUMNS: tuple[str, ...] = (
    "timestamp",
    "message_type",
    "vendor_name",
    "product_name",
    "src_ip",
    "dst_ip",
    "src_port",
    "dst_port",
    "action",
    "severity",
    "message_sanitized",
    "label_binary",
    "label_confidence",
    "suspicion_score",
    "lifecycle_stage",
    "matched_rules",
)

# Rendered input lines: (caption, column) in the order they appear in the text.
EVENT_CAPTIONS: tuple[tuple[str, str], ...] = (
    ("Timestamp", "timestamp"),
    ("Message type", "message_type"),
    ("Vendor", "vendor_name"),
    ("Product", "product_name"),
    ("Severity", "severity"),
    ("Action", "action"),
    ("Source IP", "src_ip"),
    ("Source port", "src_port"),
    ("Destination IP", "dst_ip"),
    ("Destination port", "dst_port"),
    ("Label confidence", "label_confidence"),
    ("Suspicion score", "suspicion_score"),
    ("Lifecycle stage", "lifecycle_stage"),
    ("Matched rules", "matched_rules"),
    ("Message", "message_sanitized"),
)

# The three clean label values, despite the column's "binary" name.
LABELS: tuple[str, ...] = ("benign", "suspicious", "malicious")

LABEL_COL = "label_binary"
MESSAGE_COL = "message_sanitized"
KEY_COL = "event_id"

# Placeholder written into a column the source lacks.
ABSENT_FILL = "unknown"

# Shortest raw message, in code points, that still carries information.
MIN_MESSAGE_CHARS = 20

# The one instruction every example carries.
INSTRUCTION = (
    "Assess the security event below as a SOC analyst would: classify it, "
    "rate its risk, explain why and recommend the next step."
)

# Default cap per label and output file bounds of the preparation job.
TARGET_PER_CLASS = 50_000
TRAIN_FILES = 8
EVAL_FILES = 2

# Split shares: a draw below 0.90 is train, below 0.95 validation, else test.
SPLIT_BOUNDS: tuple[tuple[str, float], ...] = (("train", 0.90), ("validation", 0.95))
SPLIT_NAMES: tuple[str, ...] = ("train", "validation", "test")

# Salts keep the draws of different steps independent of one another.
CAP_SALT = "cap:42"
SPLIT_SALT = "split:123"
SAMPLE_SALT = "sample:42"
PREVIEW_SALT = "preview:7"
SUBSET_SALT = "subset:11"

# Fraction of clean events kept for the message-length report.
LENGTH_SAMPLE_FRACTION = 0.01
PREVIEW_ROWS = 20
