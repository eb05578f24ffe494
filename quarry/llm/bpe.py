"""Byte-pair encoding and decoding of texts with a word-level vocabulary file.

A word's symbols form a doubly linked list. A priority queue holds the rank of every adjacent pair that the merge
table knows; the lowest rank is merged first, and queue entries whose symbols have changed since are skipped. This
takes O(n log n) for a word of n bytes. Decoding joins the vocabulary strings of the ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_arrays import text_slices
from quarry.workspace import table_path

#: Words whose ids a task remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 300_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: printable Latin-1 characters
    stand for themselves, the other bytes in order for the characters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes with a tokenizer file of lower-cased, byte-level BPE words with an end-of-word mark."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocabulary = dict(model["vocab"])
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.vocabulary | self.special).items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.end = model["end_of_word_suffix"] or ""
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.find_words = regex.compile(next(x["pattern"]["Regex"] for x in steps if x["type"] == "Split")).findall
        self.find_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word."""
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.end
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                 if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if right >= n or (symbols[left], symbols[right]) != pair:
                continue  # one of the two was merged since
            symbols[left], symbols[right] = pair[0] + pair[1], ""
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            for i in (before[left], left):
                if i >= 0 and after[i] < n:
                    joined = (symbols[i], symbols[after[i]])
                    if (rank := self.ranks.get(joined)) is not None:
                        heapq.heappush(queue, (rank, i, joined))
        return [self.vocabulary[s] for s in symbols if s in self.vocabulary]

    def _remember(self, word: str) -> bytes:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        ids = array("I", self.word_ids(word)).tobytes()
        if len(word) < 100:
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> array:
        """Ids of a whole text as unsigned 32-bit integers. Special strings in it become their special ids."""
        out = []
        parts = self.find_special.split(text) if self.find_special and "<|" in text else [text]
        for part in parts:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
                continue
            # lower-casing takes one character at a time, so a final capital sigma becomes an ordinary small one
            words = self.find_words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            known = self.known
            out += [known.get(w) or self._remember(w) for w in words]
        return array("I", b"".join(out))

    def decode(self, ids: array) -> str:
        """The vocabulary strings of ``ids``, joined by spaces."""
        return " ".join(map(self.strings.__getitem__, ids))


def encode_batches(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, names: list[str],
                   result: Callable[[array, str], tuple]) -> Iterator[pa.RecordBatch]:
    """doc_id and ``result(ids, decoded text)`` of every row. Results take far more memory than texts, so those of each
    slice of a batch go on before the next is encoded."""
    for batch in batches:
        keys, texts = batch.column("doc_id"), batch.column("text")
        for begin, end, _, _ in text_slices(texts):
            rows = []
            for text in texts[begin:end]:
                ids = encoder.encode(text.as_py())
                rows.append(result(ids, encoder.decode(ids)))
            made = [pa.array(x) for x in zip(*rows)]
            yield pa.RecordBatch.from_arrays([keys[begin:end], *made], ["doc_id", *names])


def _encoded(docs: DataFrame, tokenizer_file: str, fields: str, result: Callable[[array, str], tuple]) -> DataFrame:
    """doc_id and ``result(ids, decoded text)`` of every row."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    names = [x.split()[0] for x in fields.split(", ")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(lambda batches: encode_batches(batches, WordEncoder(spec), names, result),
                            f"doc_id long, {fields}")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row of ``docs``: doc_id, token_ids (array of int) and decoded (text made from the ids).

    Uses the columns doc_id and text; others are ignored. A null text counts as empty and has no ids, a null doc_id
    stays null, and repeated rows are encoded each. Executors need no copy of the tokenizer file.
    """
    packed = _encoded(docs, tokenizer_file, "packed string, decoded string",
                      lambda ids, text: (",".join(map(str, ids)), text))
    ids = F.when(F.col("packed") == "", F.array().cast("array<int>")).otherwise(
        F.split("packed", ",").cast("array<int>"))
    return packed.select("doc_id", ids.alias("token_ids"), "decoded")


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """As ``encode_documents``, with n_tokens and SHA-256 digests of the ids (little-endian unsigned 32-bit) and of
    the decoded text in place of both, for checking an encoded corpus without storing it again."""
    return _encoded(docs, tokenizer_file, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                    lambda ids, text: (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                                       hashlib.sha256(text.encode()).hexdigest()))


def document_encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digests(spark.read.parquet(table_path(sf_dir, "documents")), tokenizer_file)
