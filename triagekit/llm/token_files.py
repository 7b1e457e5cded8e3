"""Token ids of whole documents in ORC files, in ascending document order.

Documents are range-partitioned and sorted by id before they are encoded, so each file
covers a range of ids.  ORC stores the ids with integer run-length encoding in stripes
that are read in parallel; row indexes and a Bloom filter on ``doc_id`` let a reader
skip all stripes but those that hold the documents it asks for.

The byte-level vocabularies meant here never join characters across the space before a
word, so a word has the same ids wherever it stands.  Each distinct word is encoded
once and then looked up.  Texts with other runs of white space around a space, or with a
special token, are encoded whole.

NULL texts count as empty and consist of the end id alone.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.functions.joins import broadcast_if_small
from triagekit.session import materialize

END_ID = 2
# A Python worker begins a new generation of remembered words when the last has more than this.
KNOWN_WORDS = 500_000
# New words that are encoded as one text.
JOINED_WORDS = 100
# How byte-level vocabularies write a space.
SPACE = "\u0120"
# How they write the bytes that are no visible Latin-1 characters; the others stand for themselves.
BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate([*range(33), *range(127, 161), 173])}
# Bytes of text that are split into words together.
BYTES_AT_ONCE = 8_000_000

_WHITE_SPACE = r"[\pZ\x09-\x0D\x1C-\x1F\x{85}]"
_RUN_WITH_SPACE = rf"{_WHITE_SPACE} (?:{_WHITE_SPACE}|$)"


def _byte_characters(word: str) -> str:
    """A word of letters as byte-level vocabularies write its UTF-8 bytes."""
    return word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)


class WordEncoder:
    """Encode texts as the tokenizer in ``spec`` does, remembering the ids of words.

    Words are kept in two generations.  When the younger is full it becomes the older one,
    so words that still occur stay known and rare ones leave."""

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        layout = json.loads(spec)
        splitter = layout.get("pre_tokenizer") or {}
        # Whether a word of letters alone always goes to the model in one piece, byte by byte.
        self.whole_letters = (layout.get("normalizer") is None and splitter.get("type") == "ByteLevel"
                              and splitter.get("use_regex", True))
        self.after_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        # Ids of words after a space, without the punctuation that ends them.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        Texts that must be encoded whole count as a single first word."""
        column = pa.array(texts, pa.string())
        whole = pc.match_substring_regex(column, _RUN_WITH_SPACE)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(column, token))
        split = pc.split_pattern(pc.if_else(whole, "", column), " ")
        starts = self._ids(pc.if_else(whole, column, pc.list_element(split, 0)).to_pylist())
        first = split.offsets.to_numpy()[:-1]
        later = np.ones(len(split.values), dtype=bool)
        later[first] = False
        words = split.values.filter(pa.array(later)).dictionary_encode()
        # The place of each word's ids among those of the distinct words and, after them, the first words.
        places = np.empty(len(later), dtype=np.int64)
        places[later] = words.indices.to_numpy()
        places[first] = len(words.dictionary) + np.arange(len(texts))
        ids = pa.concat_arrays([self._word_ids(words.dictionary), pa.array(starts, pa.binary())]).take(pa.array(places))
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"").to_pylist()

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each of the different ``words`` after a space.

        Punctuation after a word's last letter always starts a token of its own, so the
        word and its ending are looked up apart."""
        apart = pc.match_substring_regex(words, r"\pL[[:punct:]]+$")
        stems = pc.if_else(apart, pc.ascii_rtrim(words, string.punctuation), words).dictionary_encode()
        endings = pc.replace_substring_regex(pc.if_else(apart, words, ""), r"(?s)^.*\pL", "").dictionary_encode()
        stem_ids = self._learn(stems.dictionary.to_numpy(zero_copy_only=False).tolist())
        ending_ids = self._ids(endings.dictionary.to_pylist())
        return pc.binary_join_element_wise(
            pa.array(stem_ids, pa.binary()).take(stems.indices), pa.array(ending_ids, pa.binary()).take(endings.indices), b"")

    def _learn(self, words: list[str]) -> list[bytes]:
        """The ids of different words after a space, which are known from now on."""
        if len(self.known) > KNOWN_WORDS:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        new = [word for word in words if word not in known]
        known.update({word: older[word] for word in new if word in older})
        self._encode_words([word for word in new if word not in known])
        return [*map(known.__getitem__, words)]

    def _encode_words(self, words: list[str]) -> None:
        """Encode words after a space: those of letters by the model alone, others many to a text.

        Only a word's first token begins with the space, which tells the words apart.
        Words that are empty or begin with white space would run into their neighbours."""
        if self.whole_letters:
            tokenize = self.tokenizer.model.tokenize
            self.known.update({
                word: array("I", [token.id for token in tokenize(SPACE + _byte_characters(word))]).tobytes()
                for word in words if word.isalpha()})
            words = [word for word in words if not word.isalpha()]
        joined = [word for word in words if word and not word[0].isspace()]
        alone = [word for word in words if not word or word[0].isspace()]
        groups = [joined[k:k + JOINED_WORDS] for k in range(0, len(joined), JOINED_WORDS)]
        for group, ids in zip(groups, self._ids([f" {' '.join(group)}" for group in groups])):
            starts = 4 * np.flatnonzero(self.after_space[np.frombuffer(ids, dtype=np.uint32)])
            if len(starts) == len(group):
                bounds = [*starts.tolist(), len(ids)]
                self.known.update(zip(group, [ids[a:b] for a, b in zip(bounds, bounds[1:])]))
            else:
                alone += group
        self.known.update(zip(alone, self._ids([f" {word}" for word in alone])))


@lru_cache(maxsize=1)
def worker_encoder(spec: str) -> WordEncoder:
    """The encoder of this Python worker, whose words serve all tasks that it runs."""
    return WordEncoder(spec)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, text: str = "text", key: str = "doc_id", end_id: int = END_ID
) -> None:
    """Write ``doc_id, position, ids`` of every row to the ORC folder ``path``.

    ``position`` ascends over all files.  Rows that repeat an id stay next to each other."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        encoder = worker_encoder(shared.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            group = np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE
            bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
            for start, stop in zip(bounds, bounds[1:]):
                part = batch.slice(start, stop - start)
                rows = [ids + end for ids in encoder.encode([text or "" for text in part.column("text").to_pylist()])]
                offsets = np.cumsum([0, *[len(row) // 4 for row in rows]], dtype=np.int32)
                ids = pa.array(np.frombuffer(b"".join(rows), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), ids)], names=["doc_id", "ids"])

    (docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, ids array<int>")
     .select("doc_id", F.monotonically_increasing_id().alias("position"), "ids")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", 1000).orc(path))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it."""

    @F.arrow_udf("n_tokens long, ids_crc32 long")
    def describe(ids: pa.Array) -> pa.Array:
        rows = [row.values.to_numpy().astype("<u4") for row in ids]
        return pa.StructArray.from_arrays(
            [pa.array([len(row) for row in rows], pa.int64()),
             pa.array([zlib.crc32(row.tobytes()) for row in rows], pa.int64())], names=["n_tokens", "ids_crc32"])

    rows = materialize(
        spark.read.schema("doc_id long, position long, ids array<int>").orc(path)
        .select("doc_id", "position", F.shiftright("position", 33).alias("part"), describe("ids").alias("found"))
        .select("doc_id", "position", "part", "found.*"), "token-index")
    # One row per part file, then a running sum inside each file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(broadcast_if_small(parts), "part").select(
        "doc_id", (F.col("first") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")
