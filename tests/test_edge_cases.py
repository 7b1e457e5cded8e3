"""Edge cases of each operator on small hand-built rows, odd ones included."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from triagekit.functions.presets import EVENT_COLUMNS
from triagekit.operators import clean, profile, prompts, sampling, tokens
from triagekit.sources import files

EVENT_SCHEMA = ", ".join(f"{c} string" for c in EVENT_COLUMNS)


def event_rows(spark, rows):
    """Events with every expected column as text; ``rows`` give (event_id, label, message)."""
    data = []
    for event_id, label, message in rows:
        values = {c: None for c in EVENT_COLUMNS}
        values.update(label_binary=label, message_sanitized=message)
        data.append((event_id, *[values[c] for c in EVENT_COLUMNS]))
    return spark.createDataFrame(data, f"event_id bigint, {EVENT_SCHEMA}")


def test_labels_are_lowercased_not_trimmed(spark):
    df = event_rows(spark, [(1, "BENIGN", "x" * 20), (2, " benign", "x" * 20), (3, "1", "x" * 20),
                            (4, None, "x" * 20), (5, "Malicious", "x" * 20)])
    kept = clean.clean_events(df).select("event_id", "label_binary").collect()
    assert sorted(map(tuple, kept)) == [(1, "benign"), (5, "malicious")]
    normalized = dict(clean.normalize_label(df).select("event_id", "label_binary").collect())
    assert normalized[2] == " benign" and normalized[4] is None


def test_message_length_is_tested_before_collapsing(spark):
    df = event_rows(spark, [(1, "benign", None), (2, "benign", "a" * 19), (3, "benign", "a" * 20),
                            (4, "benign", " " * 20)])
    out = dict(clean.clean_events(df).select("event_id", "message_sanitized").collect())
    assert out == {3: "a" * 20, 4: " "}


def test_only_ascii_white_space_collapses(spark):
    text = "a\t\tb\nc\x0bd\xa0e  \r\n f\x0c"
    df = event_rows(spark, [(1, "benign", text)])
    out = clean.collapse_whitespace(df).select("message_sanitized").first()[0]
    assert out == "a b c d\xa0e f "
    twice = clean.collapse_whitespace(clean.collapse_whitespace(df)).first()["message_sanitized"]
    assert twice == out


def test_conform_matches_names_ignoring_case(spark):
    df = spark.createDataFrame([(1, "Deny", None)], "event_id bigint, Action string, vendor_name string")
    out = clean.conform_schema(df).first()
    assert out["action"] == "Deny" and out["vendor_name"] is None and out["product_name"] == "unknown"
    assert clean.conform_schema(df).columns == ["event_id", *EVENT_COLUMNS]


def test_drop_report_gives_first_reason(spark):
    df = event_rows(spark, [(1, "junk", None), (2, "benign", None), (3, "benign", "short"),
                            (4, "benign", "x" * 25), (5, None, "x" * 25)])
    out = dict(clean.cleaning_drop_report(df).collect())
    assert out == {"bad_label": 2, "null_message": 1, "short_message": 1, "kept": 1}


def test_exact_cap_per_class_with_repeated_keys(spark):
    n = 50
    rows = [(i, "a") for i in range(n - 1)] + [(100 + i, "b") for i in range(n)]
    rows += [(200 + i, "c") for i in range(n + 1)]
    rows += [(999, "d")] * 300  # one key repeated many times
    df = spark.createDataFrame(rows, "event_id bigint, label_binary string")
    capped = sampling.cap_per_class(df, n)
    counts = dict(capped.groupBy("label_binary").count().collect())
    assert counts == {"a": n - 1, "b": n, "c": n, "d": n}
    assert Counter(map(tuple, capped.collect())) <= Counter(rows)


def test_cap_is_independent_of_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("event_id"),
                                  (F.col("id") % 3).cast("string").alias("label_binary"))
    one = sorted(map(tuple, sampling.cap_per_class(df.repartition(1), 700).collect()))
    many = sorted(map(tuple, sampling.cap_per_class(df.repartition(13), 700).collect()))
    assert one == many and len(one) == 2100


def test_cap_equals_full_ranking(spark):
    df = spark.range(20000).select(F.col("id").alias("event_id"),
                                   F.when(F.col("id") % 10 == 0, "rare").otherwise("hot").alias("label_binary"))
    from pyspark.sql import Window
    from triagekit.functions.draws import keyed_uniform

    w = Window.partitionBy("label_binary").orderBy(keyed_uniform("cap:42", "event_id"), "event_id")
    brute = df.withColumn("r", F.row_number().over(w)).where("r <= 1500").drop("r")
    assert sorted(map(tuple, sampling.cap_per_class(df, 1500).collect())) == sorted(map(tuple, brute.collect()))


def test_split_bounds_are_half_open(spark):
    df = spark.createDataFrame([(0.0,), (0.8999,), (0.90,), (0.9499,), (0.95,), (0.9999,)], "u double")
    out = [r[0] for r in sampling.assign_split(df, draw=F.col("u")).orderBy("u").select("split").collect()]
    assert out == ["train", "train", "validation", "validation", "test", "test"]


def test_splits_are_complete_and_stable(spark):
    df = spark.range(3000).withColumnRenamed("id", "event_id")
    a = sampling.assign_split(df.repartition(2)).collect()
    b = sampling.assign_split(df.repartition(9)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == 3000 and {r["split"] for r in a} == {"train", "validation", "test"}


def test_nested_subsets(spark):
    df = spark.range(400).select(F.col("id").alias("example_id"),
                                 F.when(F.col("id") < 300, "train").otherwise("validation").alias("split"))
    out = sampling.subset_splits(df, {"train": (50, 200), "validation": (10, 500)}, key=("example_id",))
    rows = out.collect()
    sets = {}
    for r in rows:
        sets.setdefault((r["split"], r["size"]), set()).add(r["example_id"])
    assert {k: len(v) for k, v in sets.items()} == {("train", 50): 50, ("train", 200): 200,
                                                    ("validation", 10): 10, ("validation", 500): 100}
    assert sets[("train", 50)] <= sets[("train", 200)]
    assert sets[("validation", 10)] <= sets[("validation", 500)]


def test_preview_is_not_the_first_rows(spark):
    df = spark.range(1000).select(F.col("id").alias("event_id"),
                                  F.when(F.col("id") < 800, "benign").otherwise("malicious").alias("label_binary"))
    picked = sampling.preview_examples(df, 20).collect()
    assert len(picked) == 20 and {r["event_id"] for r in picked} != set(range(20))


def test_histogram_edges(spark):
    df = spark.createDataFrame([(x,) for x in [3, 3, 10, 53]], "x int")
    hist = profile.length_histogram(df, "x").collect()
    assert len(hist) == 50 and hist[49]["count"] == 1 and hist[0]["count"] == 2
    assert sum(r["count"] for r in hist) == 4 and hist[0]["lower"] == 3.0 and hist[49]["upper"] == 53.0
    flat = profile.length_histogram(spark.createDataFrame([(7,), (7,)], "x int"), "x").collect()
    assert flat[25]["count"] == 2 and flat[0]["lower"] == 6.5 and abs(flat[49]["upper"] - 7.5) < 1e-12
    empty = profile.length_histogram(spark.createDataFrame([(None,)], "x int"), "x")
    assert empty.count() == 0


def test_matrix_fills_gaps_with_zero(spark):
    df = spark.createDataFrame([("train", "benign"), ("test", "malicious")], "split string, label_binary string")
    rows = {r["split"]: r for r in profile.split_label_matrix(df, splits=("train", "validation", "test")).collect()}
    assert rows["validation"].asDict() == {"split": "validation", "benign": 0, "suspicious": 0, "malicious": 0}
    assert rows["train"]["benign"] == 1 and rows["train"]["malicious"] == 0


def test_training_text_layouts(spark):
    df = spark.createDataFrame([("do", "ev", "ans"), ("do", "ev", None), ("", "", "")],
                               "instruction string, input string, output string")
    rows = df.select(prompts.training_text().alias("a"), prompts.inference_prompt().alias("b"),
                     prompts.inference_prompt(event_header=False).alias("c")).collect()
    a, b, c = rows[0]
    assert a == "### Instruction:\ndo\n\n### Cybersecurity Event:\nev\n\n### Response:\nans"
    assert a.startswith(b) and c == "### Instruction:\ndo\n\nev\n\n### Response:\n"
    assert rows[1]["a"] is None and rows[1]["b"] is not None
    assert rows[2]["a"] == "### Instruction:\n\n\n### Cybersecurity Event:\n\n\n### Response:\n"


def test_chat_text_order_roles_and_tail(spark):
    # Made-up conversation turns for the test.
    turns = [(1, 3, "tool", "trace"), (1, 1, "system", "sys"), (1, 2, "user", None), (1, 2, "user", None),
             (2, 1, "User", "hi"), (3, 1, "assistant", "ok")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, content string")
    plain = {r["conv_id"]: r for r in prompts.chat_text(df).collect()}
    assert plain[1]["text"] == "<|system|>\nsys</s>\n<|user|>\n</s>\n" and plain[1]["n_messages"] == 2
    assert plain[2]["text"] == "" and plain[2]["n_messages"] == 0
    tail = {r["conv_id"]: r["text"] for r in prompts.chat_text(df, generation_prompt=True).collect()}
    assert tail[1].endswith("</s>\n<|assistant|>\n") and tail[2] == "<|assistant|>\n"


def test_tokenizer_rules_and_paths_agree(spark):
    vocab = spark.createDataFrame([(0, "<unk>"), (1, "<s>"), (2, "</s>"), (3, "a"), (4, "B:")],
                                  "token_id int, piece string")
    texts = [(1, "a B: b\ta"), (2, ""), (3, None), (4, "a " * 10), (5, "<unk> <s>")]
    df = spark.createDataFrame(texts, "k int, text string")
    fast = {r["k"]: r for r in tokens.tokenize_corpus(df, "text", vocab, max_length=5).select("k", "tok.*").collect()}
    assert fast[1]["ids"] == [1, 3, 4, 0, 3] and not fast[1]["truncated"] and fast[1]["n_unknown"] == 1
    assert fast[2]["ids"] == [1] and fast[3]["ids"] is None and fast[3]["n_ids"] == 0
    assert fast[4]["ids"] == [1, 3, 3, 3, 3] and fast[4]["n_ids"] == 5 and fast[4]["truncated"]
    assert fast[5]["ids"] == [1, 0, 1] and fast[5]["n_unknown"] == 0
    slow = tokens._join_tokens(df, "text", vocab, 5, False, "tok", "piece", "token_id")
    slow_rows = {r["k"]: r for r in slow.select("k", "tok.*").collect()}
    assert slow_rows == fast
    with_eos = tokens.tokenize_corpus(df, "text", vocab, max_length=1024, eos=True).select("k", "tok.ids").collect()
    assert dict(map(tuple, with_eos))[2] == [1, 2]


def test_unknown_word_counts(spark):
    vocab = spark.createDataFrame([(3, "a"), (0, "<unk>")], "token_id int, piece string")
    df = spark.createDataFrame([("x", "a b <unk>"), ("x", "  "), ("y", None)], "split string, text string")
    out = {r["split"]: (r["words"], r["unknown"]) for r in tokens.unknown_word_counts(df, "text", vocab, ["split"]).collect()}
    assert out == {"x": (3, 1)}


def test_cross_split_duplicates_treat_null_as_equal(spark):
    rows = [("i", "x", None, "train"), ("i", "x", None, "test"), ("i", "y", "o", "train"), ("i", "y", "o", "train"),
            ("i", "z", "o", "train"), ("i", "z", "o", "validation"), ("i", "z", "o", "validation")]
    df = spark.createDataFrame(rows, "instruction string, input string, output string, split string")
    out = {r["input"]: (r["splits"], r["rows"]) for r in profile.cross_split_duplicates(df).collect()}
    assert out == {"x": (["test", "train"], 2), "z": (["train", "validation"], 3)}


def test_report_round_trip_and_empty_folder(spark, scratch):
    df = spark.createDataFrame([("a,b", 1), ('q"x', 2), ("plain", 3)], "label_binary string, count bigint")
    path = files.write_report(df, os.path.join(scratch, "r"), partitions=2)
    back = files.read_report(spark, path, "label_binary string, count bigint")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(FileNotFoundError):
        files.read_report(spark, os.path.join(scratch, "empty"), "label_binary string, count bigint")


def test_split_files_round_trip(spark, scratch):
    # Made-up example text with awkward characters for the test.
    rows = [("train", "i", 'line1\nline2 "quoted"\té中\U0001F600', "o"), ("test", "i", "x", None),
            ("validation", "", "", "")]
    df = spark.createDataFrame(rows, "split string, instruction string, input string, output string")
    paths = files.write_splits(df, os.path.join(scratch, "s"), train_files=8, eval_files=2)
    back = files.read_splits(spark, paths)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    train_dir = paths["train"].replace("file:", "")
    parts = [n for n in os.listdir(train_dir) if n.startswith("part-")]
    assert 1 <= len(parts) <= 8
    lines = [json.loads(line) for n in parts for line in open(os.path.join(train_dir, n))]
    assert len(lines) == 1 and set(lines[0]) == {"instruction", "input", "output"}
    with pytest.raises(FileNotFoundError):
        files.read_splits(spark, {"train": os.path.join(scratch, "nothing")})


def test_quantiles_within_rank_error(spark):
    values = [(lab, v) for lab, n in (("a", 1000), ("b", 7)) for v in range(n)] + [("a", 5000)]
    df = spark.createDataFrame(values, "label_binary string, x int")
    out = profile.length_quantiles(df, "x").collect()
    by = {}
    for lab, v in values:
        by.setdefault(lab, []).append(v)
    for r in out:
        data = sorted(by[r["label_binary"]])
        n = len(data)
        assert r["length"] in data
        if r["q"] == 1.0:
            assert r["length"] == data[-1]
        else:
            ranks = [i + 1 for i, v in enumerate(data) if v == r["length"]]
            assert min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n + 1


def test_ingest_delay_profile_counts_late_rows(spark, data_dir):
    from triagekit.plans import quality

    rows = {r["label_binary"]: r for r in quality.ingest_delay_profile(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert set(rows) == {"benign", "suspicious", "malicious"}
    for r in rows.values():
        assert 0 <= r["late"] <= r["timed"] <= r["rows"]
        assert r["p50_delay"] <= r["p90_delay"] <= r["p99_delay"] <= r["max_delay"]


def test_cap_with_a_hot_group_of_copies(spark):
    # One event repeated as a third of all rows, plus distinct events.
    rows = [(7, "benign", "same")] * 3000 + [(i, "benign", f"m{i}") for i in range(100, 6100)]
    df = spark.createDataFrame(rows, "event_id bigint, label_binary string, message_sanitized string")
    for n in (10, 2500, 8000, 10000):
        capped = sampling.cap_per_class(df, n).collect()
        assert len(capped) == min(n, len(rows))
        got = Counter(map(tuple, capped))
        assert got <= Counter(rows)
    from pyspark.sql import Window
    from triagekit.functions.draws import keyed_uniform

    w = Window.partitionBy("label_binary").orderBy(keyed_uniform("cap:42", "event_id"), "event_id")
    brute = df.withColumn("r", F.row_number().over(w)).where("r <= 2500").drop("r")
    assert Counter(map(tuple, brute.collect())) == Counter(map(tuple, sampling.cap_per_class(df, 2500).collect()))


def test_label_scores_against_brute_force(spark):
    from triagekit.operators import scoring

    pairs = [("benign", "benign")] * 5 + [("benign", "malicious")] * 2 + [("malicious", "malicious")] * 3 \
        + [("suspicious", None)] * 2 + [(None, "benign")]
    df = spark.createDataFrame(pairs, "reference_label string, predicted_label string")
    rows = {r["label"]: r for r in scoring.label_scores(df).collect()}
    assert (rows["benign"]["examples"], rows["benign"]["predicted"], rows["benign"]["correct"]) == (7, 6, 5)
    assert rows["malicious"]["precision"] == 3 / 5 and rows["malicious"]["recall"] == 1.0
    assert rows["suspicious"]["precision"] is None and rows["suspicious"]["recall"] == 0.0
    assert rows["overall"]["examples"] == 13 and rows["overall"]["correct"] == 8


def test_answer_field_parsing(spark):
    from triagekit.operators import scoring

    df = spark.createDataFrame([("Classification: benign\nRisk level: low",), ("no fields",), (None,)], "t string")
    out = [tuple(r) for r in df.select(scoring.answer_field("t", "Classification"),
                                      scoring.answer_field("t", "Risk level")).collect()]
    assert out == [("benign", "low"), (None, None), (None, None)]


def test_baseline_scores_the_test_split(spark, data_dir):
    from triagekit.plans import scoring as plan_scoring

    rows = {r["label"]: r for r in plan_scoring.score_answers_on_test(plan_scoring.triage_examples(spark, os.path.join(data_dir, "sf0.01"))).collect()}
    test_rows = spark.read.parquet(os.path.join(data_dir, "sf0.01", "triage_examples.parquet")).where("split = 'test'").count()
    assert rows["overall"]["examples"] == test_rows
    assert 0.0 <= rows["overall"]["recall"] <= 1.0


def test_balanced_distribution(spark):
    df = spark.createDataFrame([(i, "a" if i % 4 else "b") for i in range(100)], "event_id bigint, label_binary string")
    assert dict(profile.balanced_distribution(df, 30).collect()) == {"a": 30, "b": 25}


def test_chat_text_keeps_repeats_when_asked(spark):
    # Made-up conversation turns for the test.
    turns = [(1, 1, "user", "hi"), (1, 1, "user", "hi")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, content string")
    assert prompts.chat_text(df).first()["n_messages"] == 1
    assert prompts.chat_text(df, distinct_rows=False).first()["text"] == "<|user|>\nhi</s>\n<|user|>\nhi</s>\n"


def test_serving_prompt_with_and_without_system(spark):
    df = spark.createDataFrame([("event text",)], "u string")
    with_system, bare = df.select(prompts.serving_prompt("u", "be brief"), prompts.serving_prompt("u")).first()
    assert with_system == "<|system|>\nbe brief</s>\n<|user|>\nevent text</s>\n<|assistant|>\n"
    assert bare == "<|user|>\nevent text</s>\n<|assistant|>\n"


def test_uncut_length_counts_start_and_end(spark):
    df = spark.createDataFrame([("a b  c",), ("",), (None,)], "t string")
    rows = df.select(tokens.uncut_length("t"), tokens.uncut_length("t", eos=True)).collect()
    assert [tuple(r) for r in rows] == [(4, 5), (1, 2), (None, None)]


def test_scoring_with_model_answers(spark):
    from triagekit.plans import scoring as plan_scoring

    # Made-up examples and model answers for the test.
    examples = spark.createDataFrame(
        [(1, "test", "Classification: benign\nRisk level: low"), (2, "test", "Classification: malicious\nx"),
         (3, "train", "Classification: benign")], "example_id bigint, split string, output string")
    answers = spark.createDataFrame([(1, "Classification: benign"), (2, "Classification: benign")],
                                    "example_id bigint, answer string")
    rows = {r["label"]: r for r in plan_scoring.score_answers_on_test(examples, answers).collect()}
    assert rows["overall"]["examples"] == 2 and rows["overall"]["correct"] == 1
    assert rows["benign"]["precision"] == 0.5 and rows["malicious"]["recall"] == 0.0


def test_render_messages_matches_grouped_chat_text(spark):
    # Made-up conversation for the test.
    msgs = [("system", "s"), ("tool", "t"), ("user", None), ("assistant", "a")]
    df = spark.createDataFrame([(1, msgs), (2, [])], "conv_id bigint, messages array<struct<role:string,content:string>>")
    out = dict(df.select("conv_id", prompts.render_messages("messages", generation_prompt=True)).collect())
    assert out[1] == "<|system|>\ns</s>\n<|user|>\n</s>\n<|assistant|>\na</s>\n<|assistant|>\n"
    assert out[2] == ""
    turns = spark.createDataFrame([(1, i, r, c) for i, (r, c) in enumerate(msgs)],
                                  "conv_id bigint, turn int, role string, content string")
    grouped = prompts.chat_text(turns, generation_prompt=True).first()["text"]
    assert grouped == out[1]


def test_cap_from_written_survivors_matches_ranking(spark):
    from triagekit.functions.draws import keyed_uniform
    from triagekit.session import materialize

    rows = [(7, "benign", "same")] * 3000 + [(i, "benign" if i % 3 else "malicious", f"m{i}") for i in range(100, 9100)]
    df = spark.createDataFrame(rows, "event_id bigint, label_binary string, message_sanitized string")
    for n in (40, 2500, 7000):
        u = keyed_uniform("cap:42", "event_id")
        floors = sampling.cap_floors(sampling.draw_profile(df, "label_binary", u), n)
        marked = sampling.mark_survivors(df, floors, "label_binary", u)
        written = materialize(marked.where("_survivor").drop("_survivor"), "survivors")
        got = Counter(map(tuple, sampling.cap_from_survivors(written, df.columns).collect()))
        want = Counter(map(tuple, sampling.cap_per_class(df, n).collect()))
        assert got == want and sum(got.values()) == sum(min(n, c) for c in (6000 + 3000, 3000))
