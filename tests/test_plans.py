"""Physical plans: what reaches the scan, where Python runs, how windows partition."""

from __future__ import annotations

import os
import re

import pytest

from triagekit.plans import chat, documents, events, examples, tokens

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = {
    "clean_events": events.clean_events,
    "cleaning_drop_report": events.cleaning_drop_report,
    "label_counts_by_source": events.label_counts_by_source,
    "cap_events_per_label": events.cap_events_per_label,
    "balanced_split_matrix": events.balanced_split_matrix,
    "build_instruction_examples": events.build_instruction_examples,
    "message_length_quantiles": events.message_length_quantiles,
    "inference_prompt_text": examples.inference_prompt_text,
    "cross_split_duplicate_examples": examples.cross_split_duplicate_examples,
    "training_subsets": examples.training_subsets,
    "chat_transcript_text": chat.chat_transcript_text,
    "token_length_histogram": tokens.token_length_histogram,
    "unknown_token_rate": tokens.unknown_token_rate,
    "cap_documents_per_language": documents.cap_documents_per_language,
}


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_and_partitioned_windows(spark, data_dir, capsys, name):
    text = plan_text(JVM_ONLY[name](spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert not [node for node in PYTHON_NODES if node in text], name
    for line in re.findall(r"\(\d+\) Window\n(?:.*\n){1,3}?Arguments: (.*)", text):
        # Arguments: [window expressions], [partition spec], [order spec]
        assert "], [], [" not in line, f"{name}: unpartitioned window"


def test_tokeniser_is_the_only_python(spark, data_dir, capsys):
    text = plan_text(tokens.tokenize_training_text(spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_scan_is_pruned_and_filtered(spark, data_dir, capsys):
    text = plan_text(events.label_counts_by_source(spark, os.path.join(data_dir, "sf0.01")), capsys)
    schema = re.search(r"ReadSchema: (struct<.*>)", text).group(1)
    assert "ingested_at" not in schema and "src_port" not in schema
    assert "IsNotNull(message_sanitized)" in text


def test_cap_filters_before_the_window_shuffle(spark, data_dir, capsys):
    from triagekit.operators import sampling

    usable = events.clean_soc_events(spark, os.path.join(data_dir, "sf0.01"))
    text = plan_text(sampling.cap_per_class(usable, 500), capsys)
    assert "BroadcastHashJoin" in text and "Window" in text
    tree = text.split("\n\n")[0]
    # The survivors' join (with its bucket condition) sits below the window's exchange.
    assert tree.index("Window") < tree.index("Exchange") < tree.index("BroadcastHashJoin")


def test_table_cap_ranks_only_the_floor_bucket(spark, data_dir, capsys):
    text = plan_text(events.cap_events_per_label(spark, os.path.join(data_dir, "sf0.01"), 500), capsys)
    tree = text.split("\n\n")[0]
    # Two branches over the written survivors; only one holds the window.
    assert "Union" in tree and tree.count("Window") == 1 and "cap-survivors" in text
    assert "soc_events.parquet" not in text


def test_answer_lookup_is_broadcast(spark, data_dir, capsys):
    text = plan_text(events.label_response_text(spark, os.path.join(data_dir, "sf0.01")), capsys)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_split_input_is_not_redistributed(spark, data_dir, scratch, capsys):
    target = spark.sparkContext.defaultParallelism
    events_path = os.path.join(data_dir, "sf0.01", "soc_events.parquet")
    spark.read.parquet(events_path).repartition(2 * target).write.parquet(os.path.join(scratch, "soc_events.parquet"))
    many = plan_text(events.label_counts_by_source(spark, scratch), capsys)
    assert "RoundRobinPartitioning" not in many
    tree = many.split("\n\n")[0]
    # Partial aggregation runs before the only shuffle.
    assert tree.count("Exchange") == 1 and tree.rindex("HashAggregate") > tree.index("Exchange")
