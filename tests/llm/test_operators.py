"""Corpus operators against brute force, on small tables made up for each test."""

from __future__ import annotations

import os
import random
import re
import string
import struct
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from pyspark.sql import functions as F

from triagekit.llm.exact_dedup import drop_copies, find_copies, update_seen_texts
from triagekit.llm.jaccard_join import _region_links, drop_near_copies, similar_documents
from triagekit.llm.language_id import identify_languages, train_language_model
from triagekit.llm.mixing import plan_mix, take_mix
from triagekit.llm.nearest import nearest_vectors
from triagekit.llm.packing import best_boundaries, pack_batches
from triagekit.llm.pseudonyms import pseudonymize
from triagekit.llm.repeated_text import _merged, remove_repeats
from triagekit.llm.secret_scan import SecretModel, _calibrate, secret_spans, train_secret_model
from triagekit.llm.token_files import WordEncoder, token_index, write_token_files
from triagekit.operators.components import connected_components

# Columns whose names the operators also use inside.
SCHEMA = ("doc_id long, text string, lang string, source string, id string, size string, score string, "
          "rank string, part string, batch string, number string, n_tokens string, digest string, n_found string")
WORDS = "the red fox ran over old green hills while seven quiet owls looked down from tall dark trees at night".split()


def _text(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS) + str(rng.integers(50)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long = _text(1, 300)
    odd = [None, None, "", " \t\n", "one", "ONE", "one two", "é", "x" * 5000, "12 34", long, long, long.replace(" ", "\n ", 5),
           long + " end", long.replace("fox", "dog", 3), _text(2, 90) + " " + long[:700], "ab " * 400, _text(3, 4000)]
    return {k * 7 % 101: t for k, t in enumerate(odd + [_text(k + 9, 60) for k in range(12)])}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ("en", "de", None)[k % 3], ("b", "a", None)[k % 3], *["clash"] * 10) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_language_is_learned_from_text_alone(spark):
    # Two made-up languages of different letters.
    rng = np.random.default_rng(4)
    rows = [(k, " ".join("".join(rng.choice(list(("abcde", "vwxyz")[k % 2]), 5)) for _ in range(30)), "pq"[k % 2]) for k in range(60)]
    model = train_language_model(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    found = identify_languages(spark.createDataFrame(
        [*rows[40:], (98, None, "p"), (99, "12 !", "p")], "doc_id long, text string, score string"), model)
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    got = {r["doc_id"]: r for r in found.collect()}
    assert all(got[k]["lang_pred"] == name and 0.5 < got[k]["score"] <= 1 for k, _, name in rows[40:])
    assert got[98]["lang_pred"] == got[99]["lang_pred"] == "und" and got[98]["score"] == 0


def _plain(text: str | None) -> str:
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def test_exact_copies(docs, texts, empty):
    groups: dict[str, list[int]] = {}
    for key, text in texts.items():
        groups.setdefault(_plain(text), []).append(key)
    want = {k: (min(g), len(g), k == min(g)) for g in groups.values() for k in g}
    # A digest of one character puts different texts in one state entry: their bytes decide.
    for found in (find_copies(docs), find_copies(docs, digest=lambda text: F.substring(F.sha2(text, 256), 1, 1))):
        assert {r["id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()} == want
    assert drop_copies(docs).count() == len(groups) and drop_copies(docs).columns == docs.columns
    assert find_copies(empty).count() == 0


def test_seen_texts_outlive_a_run(spark, scratch):
    def arrive(rows):
        spark.createDataFrame(rows, "id long, digest string, locator string").write.mode("append").parquet(f"{scratch}/in")
        return {r["digest"]: (r["id"], r["locator"], r["copies"]) for r in update_seen_texts(spark, f"{scratch}/in", f"{scratch}/state").collect()}

    assert arrive([(5, "x", "f1"), (6, "y", "f1")]) == {"x": (5, "f1", 1), "y": (6, "f1", 1)}
    assert arrive([(2, "x", "f2"), (9, "y", "f2")]) == {"x": (2, "f2", 2), "y": (6, "f1", 2)}


def _shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_similar_documents(docs, texts, empty, width, threshold):
    sets = {k: _shingles(t, width) for k, t in texts.items()}
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    found = similar_documents(docs, width=width, threshold=threshold).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(sets[k]), root[k]) for k in sets}
    assert similar_documents(empty).count() == 0 and drop_near_copies(empty).columns == docs.columns


def test_large_regions_are_divided_without_losing_links(spark, monkeypatch):
    import triagekit.llm.jaccard_join as join
    rng = np.random.default_rng(8)
    bases = [rng.integers(1, 1 << 60, 60) for _ in range(5)]
    sets = [np.unique(np.concatenate([b[rng.random(60) < 0.97], rng.integers(1, 1 << 60, 1)])) for b in bases for _ in range(30)]
    ids = np.arange(len(sets))
    want = _region_links(ids, sets, 0.8)
    monkeypatch.setattr(join, "REGION_DOCUMENTS", 20)
    members = spark.createDataFrame([(1, 0, int(k), s.tolist()) for k, s in zip(ids, sets)], "region long, side int, id long, shingles array<long>")
    found = {r["id"]: r["root"] for r in connected_components(join._join_regions(join._divide(members, 0.8), 0.8)).collect()}
    assert len(set(want)) < 20
    assert [found.get(int(k), int(k)) for k in ids] == want.tolist()


def test_mix_reaches_targets(spark, docs, empty):
    rows = [(k, "w " * (5 + k * k % 40), "cab"[k % 7 % 3], "s") for k in range(900)] + [(k, None, None, "s") for k in range(900, 903)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = plan_mix(table).collect()
    source = {r[0]: r[2] for r in rows}
    target = {source[r["id"]]: r["target"] for r in found}
    taken: Counter = Counter()
    for row in found:
        taken[source[row["id"]]] += row["copies"] * row["size"]
        assert 0 <= row["copies"] <= 3
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found)) and target[None] == 0
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)
    assert sorted(plan_mix(table.repartition(7)).collect()) == sorted(found)
    mixed = take_mix(table)
    assert mixed.columns == table.columns and mixed.count() == sum(r["copies"] for r in found)
    assert plan_mix(docs).count() == docs.count() and take_mix(empty).count() == 0


def test_packing(docs, texts, empty):
    lengths, counts = [1, 4, 5, 9, 20, 21], [5, 3, 8, 1, 2, 2]

    def padded(bounds):
        return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))

    best = min(padded((a, b, 21)) for a in lengths for b in lengths)
    assert padded(best_boundaries(lengths, counts, 3)) == best
    packed = pack_batches(docs, batch_tokens=512, buckets=4)
    batches: dict[tuple, list] = {}
    for row in packed.collect():
        assert row["n_tokens"] == len((texts[row["doc_id"]] or "").split())
        batches.setdefault((row["bucket_tokens"], row["batch"]), []).append(row)
    assert sum(map(len, batches.values())) == len(texts) and len({b for b, _ in batches}) <= 4
    for (bound, _), rows in batches.items():
        assert all(r["n_tokens"] <= bound for r in rows) and (len(rows) == 1 or len(rows) * bound <= 512)
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    assert pack_batches(empty).count() == 0


@pytest.mark.parametrize("bucket", [20_000, 3])
def test_repeated_text(docs, texts, empty, monkeypatch, bucket):
    monkeypatch.setattr("triagekit.llm.repeated_text.BUCKET", bucket)
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(d[k:k + 200] for d in data.values() for k in range(len(d) - 199))
    for row in remove_repeats(docs).collect():
        own = data[row["id"]]
        gone = bytearray(len(own))
        for k in range(len(own) - 199):
            if seen[own[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        assert bytes(row["kept"]) == bytes(b for b, g in zip(own, gone) if not g)
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(own), sum(gone), len(re.findall(b"\1+", gone)))
    assert remove_repeats(empty).count() == 0


def test_a_passage_in_most_documents_is_divided(spark, monkeypatch, scratch):
    import triagekit.llm.repeated_text as repeated
    resolve = repeated._resolve

    def watched(batches):
        sizes = {}

        def seen():
            for batch in batches:
                for row in batch.select([n for n in ("rank", "part") if n in batch.schema.names]).to_pylist():
                    sizes[tuple(row.values())] = sizes.get(tuple(row.values()), 0) + 1
                yield batch

        yield from resolve(seen())
        with open(f"{scratch}/{os.getpid()}-{id(sizes)}", "a") as file:
            file.write(f"{max(sizes.values(), default=0)}\n")

    monkeypatch.setattr(repeated, "_resolve", watched)
    monkeypatch.setattr(repeated, "BUCKET", 50, raising=False)
    shared = _text(5, 120)
    rows = [(k, f"{_text(k + 100, 40)} {shared} {_text(k + 5000, 40)}") for k in range(600)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 600 and all(r["n_spans"] == 1 and r["n_removed"] >= len(shared) + 2 for r in found)
    sizes = [int(line) for name in os.listdir(scratch) for line in open(f"{scratch}/{name}")]
    assert 1 < max(sizes) < 150


def test_repeated_text_leaves_no_shuffled_texts_on_disk(spark):
    def shuffles() -> dict[str, int]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(k).getName(): files.apply(k).length() for k in range(files.size())
                if files.apply(k).getName().endswith(".data")}

    shared = _text(5, 120)
    docs = spark.createDataFrame([(k, f"{_text(k + 100, 40)} {shared}") for k in range(600)], "doc_id long, text string")
    before = shuffles()
    remove_repeats(docs)
    for _ in range(20):  # Spark removes the files in the background
        left = sum(size for name, size in shuffles().items() if name not in before)
        if left < 10_000:
            break
        time.sleep(0.5)
    assert left < 10_000


def test_pseudonyms_keep_formats_and_links(spark, docs):
    # Personal data made up for this test.
    rows = [(1, "card 4111 1111 1111 1111, phone +1 (017) 555-7713 on 2024-02-29 from 10.1.2.3"),
            (2, "again 4111 1111 1111 1111 but 2023-02-30 is no date"), (3, "a.b@mail.example.com!"), (4, None), (5, "no number")]
    found = {r["doc_id"]: r for r in pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    card = found[1]["text"][5:24]
    assert re.fullmatch(r"card \d{4} \d{4} \d{4} \d{4}, phone \+1 \(\d{3}\) \d{3}-\d{4} on \d{4}-\d\d-\d\d from [\d.]+", found[1]["text"])
    digits = [int(d) for d in card.replace(" ", "")][::-1]
    assert sum(digits[::2]) % 10 == -sum(2 * d - 9 * (d > 4) for d in digits[1::2]) % 10
    assert found[2]["text"] == f"again {card} but 2023-02-30 is no date" and card != "4111 1111 1111 1111"
    assert "mail.example.com" not in found[3]["text"] and found[4]["text"] is None and found[5]["text"] == "no number"
    numbers = spark.range(5000).select(F.format_string("10.0.%d.%d", F.floor(F.col("id") / 256), F.col("id") % 256).alias("text"))
    assert pseudonymize(numbers, "key").distinct().count() == 5000
    hidden = pseudonymize(docs, "hidden-secret")
    hidden.collect()
    plan = hidden._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "hidden-secret" not in plan
    first, second = (pseudonymize(numbers.limit(1)).first()["text"] for _ in range(2))
    assert first != second


def test_card_numbers_next_to_other_numbers(spark):
    # Card numbers made up for this test.
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005", "4111111111111111", "1234 5678 9012 3456"]
    around = ["{}", "{} 2027", "{}-2027", "{} 12/27", "2027 {}", "123 {}", "{} 4012 8888 8888 1881", "4012 8888 8888 1881 {}", "{} 4012888888881881"]
    # No issuer has numbers like the last: a short number before it may be its beginning.
    rows = [(k, c, a.format(card)) for k, card in enumerate(cards) for c, a in enumerate(around) if (k, a) != (4, "123 {}")]
    rows += [(k, 20, f"{card} 123") for k, card in enumerate(cards[:4])] + [(9, 0, "3704 0044 0532 0130 00")]
    found = {r[:2]: r["text"] for r in pseudonymize(spark.createDataFrame(rows, "card int, place int, text string"), "key").collect()}
    other = pseudonymize(spark.createDataFrame([("4012 8888 8888 1881",)], "text string"), "key").first()["text"]
    for k, place, text in rows[:-1]:
        want = text.replace(cards[k], found[k, 0]).replace("4012 8888 8888 1881", other).replace("4012888888881881", other.replace(" ", ""))
        assert found[k, place] == want and found[k, 0] != cards[k], text
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4} \d\d", found[9, 0]) and found[9, 0][:19] != "3704 0044 0532 0130"


def test_telephone_and_date_formats(spark):
    # Personal data made up for this test.
    texts = ["+14155550123", "4155550123", "1-415-555-0123", "+1 (415) 555-0123", "14155550123", "415.555.0123",
             "+44 20 7946 0958", "+44 (0)20 7946 0958", "+442079460958", "+44 20 7946 0958 12", "+49 30 1234567", "+33 1 23 45 67 89",
             "3/14/1990", "03/14/1990", "1990-03-14T10:00", "1990-3-14", "14.3.1990", "1990-03-14"]
    rows = [(k, f"a {text} b") for k, text in enumerate(texts)] + [(90, "at 1700000000 on 2/30/2023")]
    found = {r["k"]: r["text"][2:-2] for r in pseudonymize(spark.createDataFrame(rows, "k int, text string"), "key").collect()}
    assert found.pop(90) == rows[-1][1][2:-2]
    for k, text in enumerate(texts):
        shape = (r"\d+", r"\d+") if k >= 12 else (r"\d", r"\d")
        assert found[k] != text and re.sub(shape[0], "0", found[k]) == re.sub(shape[1], "0", text), text
    digits = [re.sub(r"\D", "", found[k]) for k in range(12)]
    assert len({d[-10:] for d in digits[:6]}) == 1
    assert len({d[-10:] for d in digits[6:9]}) == 1 and found[9] == found[6] + " 12"
    assert all(found[k].startswith(texts[k][:3]) for k in range(6, 12))
    assert found[14] == found[17] + "T10:00"
    days = {tuple(sorted(map(int, re.findall(r"\d+", found[k][:10])))) for k in range(12, 18)}
    assert len(days) == 1


def test_secret_scan(spark):
    # Credentials made up for this test.
    rows = [(k, f"{WORDS[k % 19]} token = \"{hash((k, 1)) % (1 << 63):020x}{k:020x}\" and {'word' * 5}{'abc'[k % 3]}{WORDS[k % 17] * 3}") for k in range(80)]
    docs = spark.createDataFrame([*rows, (80, None), (81, 'passwd: "short" é AKIA' + "Q7" * 10)], "doc_id long, text string")
    for model in (None, train_secret_model(docs)):
        found = {r[0]: [tuple(s)[:3] for s in r[1]] for r in docs.select("doc_id", secret_spans(spark, "text", model)).collect()}
        assert found[80] == [] and ("access", 18, 42) in found[81]
        for key, text in rows:
            start = text.index("token")
            assert found[key][:2] == [("assign", start, start + 49), ("hex", start + 9, start + 49)]


def test_findings_like_ordinary_names_keep_their_recall():
    # One feature with overlapping classes: most findings score below one half.
    rng = np.random.default_rng(6)
    labels = np.repeat([0, 1], [900, 100])
    logits = rng.normal(labels * 0.5, 1)

    class Overlapping(SecretModel):
        def _forward(self, chars):
            return (chars,)

    model = Overlapping(*[np.zeros(1)] * 4)
    _calibrate(model, logits, labels)
    scores = 1 / (1 + np.exp(-model.scale[0] * logits - model.scale[1]))
    assert model.threshold < 0.5 and (scores[labels == 1] >= model.threshold - 1e-12).mean() >= 0.95


def test_rare_secrets_train_the_network_in_a_large_table(spark):
    # Credentials made up for this test: 16 in 200,000 documents.
    key = F.sha2(F.col("id").cast("string"), 256)
    text = F.when(F.col("id") % 12_500 == 0, F.concat(F.lit("see token = "), F.upper(key))).otherwise(
        F.concat(F.lit("plain_words_of_document_"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")))
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    model = train_secret_model(docs)
    assert model is not None
    again = train_secret_model(docs.repartition(3))
    assert again.threshold == model.threshold and (again.out == model.out).all()


def test_every_candidate_takes_part_in_training(spark):
    # Names made up for this test, each in a document of its own.
    name = F.concat(F.lit("plain_words_of_document_"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"))
    docs = spark.range(20_000).select("id", name.alias("text"))
    whole = train_secret_model(docs)
    for left_out in (5, 19_999):
        assert (train_secret_model(docs.where(docs["id"] != left_out)).out != whole.out).any()


def test_network_finds_secrets_that_no_pattern_names(spark):
    # Keys and names made up for this test: random characters against texts of ordinary words.
    rng = random.Random(3)
    shapes = [string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "+/"]
    keys = ["".join(rng.choices(shapes[k % 3], k=rng.randint(16, 60))) for k in range(300)]
    names = ["_".join(rng.choices(WORDS, k=4)) + f"_{k}" for k in range(1000)]
    rows = [(k, f"open it with {word} and go") for k, word in enumerate(keys + names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_secret_model(docs.where(docs["doc_id"] >= 800))  # no key is among these
    found = {r[0] for r in docs.select("doc_id", secret_spans(spark, "text", model).alias("s")).where(
        "exists(s, x -> x.kind = 'learned' AND x.start = 13)").collect()}
    assert len([k for k in found if k < 300]) >= 285
    assert len([k for k in found if k >= 300]) <= 10
    assert train_secret_model(docs.where("false")).score([b" " * 72]).shape == (1,)


def test_many_ranges_of_one_text_are_merged(spark):
    rng = np.random.default_rng(8)
    starts = np.unique(rng.integers(0, 2_000_000, 40_000))
    rows = [(1, [(int(s), int(s) + 20) for s in rng.permutation(starts)]), (2, [(5, 7)]), (3, [(4, 6), (0, 4), (7, 9)])]
    table = spark.createDataFrame(rows, "id long, all array<struct<start: long, end: long>>")
    found = {r[0]: [tuple(s) for s in r[1]] for r in table.select("id", _merged(F.col("all"))).collect()}
    covered = np.zeros(2_000_022, dtype=np.int8)
    for start in starts:
        covered[start + 1:start + 21] = 1
    edges = np.flatnonzero(np.diff(covered))
    assert found == {1: list(zip(edges[::2].tolist(), edges[1::2].tolist())), 2: [(5, 7)], 3: [(0, 6), (7, 9)]}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(300, 8)))]
    rows += [(k, rows[0][1]) for k in range(300, 340)] + [(400, None), (401, [0.0] * 8), (402, [None] * 8), (403, [float("nan")] * 8), (500, [1.0, 2.0]), (600, [1.0, 2.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for row in nearest_vectors(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert found.pop(500) == [(600, 0.5)] and found.pop(600) == [(500, 0.5)]
    vectors = {k: np.array(v) for k, v in rows[:340]}
    for query, near in found.items():
        want = sorted((np.sqrt(((v - vectors[query]) ** 2).sum()), k) for k, v in vectors.items() if k != query)[:10]
        assert [k for k, _ in near] == [k for _, k in want] and [s for _, s in near] == pytest.approx([s for s, _ in want])
    assert set(found) == {0, 100, 200, 300}


def _save_tokenizer(path: str) -> Tokenizer:
    """A vocabulary of single bytes, with one merge across letters."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(models.BPE({**{c: k + 3 for k, c in enumerate(alphabet)}, "fo": 300}, [("f", "o")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<|end|>"])
    tokenizer.save(path)
    return tokenizer


def test_words_have_the_ids_of_whole_texts(scratch, monkeypatch):
    tokenizer = _save_tokenizer(f"{scratch}/tokens.json")
    monkeypatch.setattr("triagekit.llm.token_files.KNOWN_WORDS", 200)  # words are forgotten and learned again
    with open(f"{scratch}/tokens.json", encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    pieces = [*" " * 12, "  ", *"\n\t\u3000\x1c\x85aBé1٣.,'-_中\u0301\u0120", "'s", "!!", "fo", "<|end|>", "😀"]
    rng = np.random.default_rng(6)
    for _ in range(1000):
        texts = ["".join(rng.choice(pieces, rng.integers(15))) for _ in range(rng.integers(1, 10))]
        for text, found in zip(texts, encoder.encode(texts), strict=True):
            ids = tokenizer.encode(text, add_special_tokens=False).ids
            assert found == struct.pack(f"<{len(ids)}I", *ids), repr(text)


def test_words_are_remembered_without_their_endings(scratch):
    tokenizer = _save_tokenizer(f"{scratch}/tokens.json")
    with open(f"{scratch}/tokens.json", encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    text = "a fox, fox. fox!) été? été ñandú's 12."
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode([text, "", text]) == [struct.pack(f"<{len(ids)}I", *ids), b"", struct.pack(f"<{len(ids)}I", *ids)]
    assert set(encoder.known) == {"fox", "été", "ñandú's", "12."}
    assert encoder.encode([]) == []


def test_token_files_round_trip(spark, docs, texts, empty, scratch):
    tokenizer = _save_tokenizer(f"{scratch}/tokens.json")
    more = {**texts, 1000: "fox  fox \n <|end|>!! fo<|end|> 's", 1001: "a   b don't%%% "}
    write_token_files(spark.createDataFrame(list(more.items()), "doc_id long, text string").repartition(3), f"{scratch}/out", f"{scratch}/tokens.json")
    start, found = 0, {r["doc_id"]: tuple(r)[1:] for r in token_index(spark, f"{scratch}/out").collect()}
    for key in sorted(more):
        ids = [*tokenizer.encode(more[key] or "", add_special_tokens=False).ids, 2]
        assert found[key] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert any(name.endswith(".orc") for name in os.listdir(f"{scratch}/out"))
    write_token_files(empty, f"{scratch}/none", f"{scratch}/tokens.json")
    assert token_index(spark, f"{scratch}/none").count() == 0
