"""Language identification with unigram pieces, summed over every way to cut a word into pieces.

Each language has a probability for every piece of a fixed public vocabulary. The likelihood of a word is the sum,
over all its segmentations, of the product of their pieces' probabilities; a forward pass over the word computes it.
The likelihood of a text is the product over its words. Pieces never span words, so this equals the sum over all
segmentations of the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_arrays import mix
from quarry.workspace import table_path

#: About so many texts of each language are read to estimate the piece probabilities, and this much of each at most.
TEXTS_PER_LANGUAGE = 500
FIT_CHARS = 20_000
#: Words up to this length are scored side by side; longer runs without white space one by one, in slices.
WORD_CHARS = 32
RUN_SLICE = 1 << 16
#: Words whose scores a task remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 300_000
SCORED_CHARS = 1 << 20
#: Probability of a character that no piece covers, the same for every language.
UNKNOWN = 1e-9

_POWERS = np.cumprod(np.append(np.uint64(1), np.full(WORD_CHARS + 1, 0x9E3779B97F4A7C15, np.uint64)))


def _prefix_hashes(texts: np.ndarray) -> np.ndarray:
    """Row j holds the polynomial hash of the first j characters of each text of a fixed-width string array."""
    codes = np.ascontiguousarray(texts).view(np.uint32).reshape(len(texts), -1).T.astype(np.uint64)
    out = np.zeros((len(codes) + 1, len(texts)), np.uint64)
    for j, row in enumerate(codes):
        out[j + 1] = out[j] * _POWERS[1] + row
    return out


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(42)).astype(np.int64)


def _pieces(proto: bytes) -> tuple[sentencepiece.SentencePieceProcessor, dict[str, int]]:
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i)
                                                              or model.is_unknown(i)))
    return model, {model.id_to_piece(i): i for i in plain}


def fit_pieces(docs: DataFrame, proto: bytes, texts_per_language: int = TEXTS_PER_LANGUAGE
               ) -> tuple[list[str], np.ndarray]:
    """Languages in alphabetical order and the probability of every piece (rows) in each (columns).

    Counts the pieces of different texts of every non-null ``lang``, ``texts_per_language`` of them on average, and of each
    the first ``FIT_CHARS`` characters. Texts are chosen where they lie, by a limit on their hash that follows from the
    number of texts in the language. One is added to each count, so unseen pieces stay possible.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    # one row per language, fewer than the model itself has numbers: texts stay where they are
    sample = known.join(F.broadcast(sizes), "lang").where(share * F.col("n") < texts_per_language).select(
        "lang", F.substring("text", 1, FIT_CHARS).alias("text")).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = _pieces(proto)
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                ids = model.encode(text.lower(), num_threads=1)
                counts = seen.setdefault(lang, np.zeros(model.get_piece_size(), np.int64))
                counts += np.bincount(ids, minlength=len(counts))
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                              pa.array(counts[used])], ["lang", "piece", "n"])

    # at most one row per language and piece of the vocabulary comes back
    counted = (sample.select("lang", "text").repartition("lang", F.pmod(F.hash("text"), F.lit(16)))
               .mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
               .toPandas())
    languages = sorted(counted["lang"].unique())
    model, _ = _pieces(proto)
    table = np.ones((model.get_piece_size(), len(languages)))
    for k, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        table[own["piece"].to_numpy(), k] += own["n"].to_numpy()
    return languages, table / table.sum(0)


class WordScorer:
    """Log-likelihood of words in every language, for many words at once."""

    def __init__(self, pieces: dict[str, int], probabilities: np.ndarray):
        self.longest = max(map(len, pieces), default=1)
        self.count = probabilities.shape[1]
        hashes = _prefix_hashes(np.array(list(pieces), f"U{self.longest}"))
        hashes = hashes[[len(x) for x in pieces], np.arange(len(pieces))]
        order = np.argsort(hashes)
        self.hashes, self.rows = hashes[order], probabilities[list(pieces.values())][order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[_slot(self.hashes)] = True
        self.places: dict[str, int] = {}
        self.table = np.zeros((REMEMBERED_WORDS, self.count))

    def score(self, words: list[str]) -> np.ndarray:
        """One row per word. Words are scored in blocks, long runs one by one."""
        marked = sorted(((i, "▁" + w) for i, w in enumerate(words) if len(w) <= WORD_CHARS), key=lambda x: -len(x[1]))
        out = np.zeros((len(words), self.count))
        step = max(500, 80_000 // self.count)
        for begin in range(0, len(marked), step):
            owners, texts = zip(*marked[begin:begin + step])
            out[list(owners)] = self._forward(texts)
        for i, word in enumerate(words):
            if len(word) > WORD_CHARS:
                out[i] = self._run("▁" + word)
        return out

    def _lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of ``hashes`` that belong to pieces, and these pieces' rows."""
        found = np.flatnonzero(self.maybe[_slot(hashes)])
        rows = np.minimum(np.searchsorted(self.hashes, hashes[found]), len(self.hashes) - 1)
        same = self.hashes[rows] == hashes[found]
        return found[same], rows[same]

    def _run(self, text: str) -> np.ndarray:
        """The forward pass over one text of any length. Only the sums that a piece can still start from are kept, scaled
        so that they neither vanish nor lose precision."""
        sums, scale = [np.ones(self.count)], np.zeros(self.count)
        for begin in range(0, len(text), RUN_SLICE):
            earlier = min(begin, self.longest - 1)
            part = text[begin - earlier:begin + RUN_SLICE]
            codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
            pieces: list[list[tuple[int, int]]] = [[] for _ in range(len(part) + 1)]
            hashes = np.zeros(len(part) + 1, np.uint64)
            for size in range(1, min(self.longest, len(part)) + 1):
                hashes = hashes[:len(part) - size + 1] * _POWERS[1] + codes[size - 1:]
                for start, row in zip(*(x.tolist() for x in self._lookup(hashes))):
                    pieces[start + size].append((size, row))
            for found in pieces[earlier + 1:]:
                total = sums[-1] * UNKNOWN
                for size, row in found:
                    total = total + sums[-size] * self.rows[row]
                sums = [*sums[1 - self.longest:], total] if self.longest > 1 else [total]
                if total.min() < 1e-100:
                    scale += np.log(total)
                    sums = [x / total for x in sums]
        return scale + np.log(sums[-1])

    def _forward(self, texts: tuple[str, ...]) -> np.ndarray:
        """The forward pass over texts in falling order of length: ``sums[j]`` holds, per text and language, the
        total over all segmentations of the first j characters."""
        lengths = np.array([len(x) for x in texts])
        prefix = _prefix_hashes(np.array(texts, f"U{lengths[0]}"))
        sums = np.zeros((lengths[0] + 1, len(texts), self.count))
        sums[0] = 1
        for j in range(1, lengths[0] + 1):
            n = int(np.searchsorted(-lengths, -j, "right"))  # the texts that reach this far
            sums[j, :n] = sums[j - 1, :n] * UNKNOWN
            for i in range(max(0, j - self.longest), j):
                part = prefix[j, :n] - prefix[i, :n] * _POWERS[j - i]
                found, rows = self._lookup(part)
                sums[j, found] += sums[i, found] * self.rows[rows]
        return np.log(sums[lengths, np.arange(len(texts))])

    def text_scores(self, texts: list[str]) -> np.ndarray:
        """Sums over all words of each text."""
        split = [text.lower().split() for text in texts]
        words = [w for x in split for w in x]
        owners = np.repeat(np.arange(len(texts)), [len(x) for x in split])
        total = np.zeros((len(texts), self.count))
        for begin in range(0, len(words), REMEMBERED_WORDS // 2):
            part = words[begin:begin + REMEMBERED_WORDS // 2]
            places = list(map(self.places.get, part))
            if None in places:
                new = {w for w, p in zip(part, places) if p is None}
                if len(self.places) + len(new) > REMEMBERED_WORDS:
                    self.places.clear()
                    new = set(part)
                held = len(self.places)
                self.table[held:held + len(new)] = self.score(list(new))
                self.places.update(zip(new, range(held, held + len(new))))
                places = list(map(self.places.__getitem__, part))
            own = owners[begin:begin + REMEMBERED_WORDS // 2]
            firsts = np.flatnonzero(np.diff(own, prepend=-1))
            total[own[firsts]] += np.add.reduceat(self.table[places], firsts)
        return total


def identify_languages(docs: DataFrame, languages: list[str], probabilities: np.ndarray, proto: bytes) -> DataFrame:
    """Columns of ``docs`` other than text, with lang_pred and score (its share of the likelihood over all languages).

    A text that is null or has no letter gets ``und`` and score 0. Equal likelihoods go to the language that comes
    first in the alphabet. Columns of ``docs`` named lang_pred or score are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("text", "lang_pred", "score")]
    model = docs.sparkSession.sparkContext.broadcast((proto, languages, probabilities))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, names, table = model.value
        scorer = WordScorer(_pieces(data)[1], table) if names else None
        for batch in batches:
            best, shares = ["und"] * batch.num_rows, np.zeros(batch.num_rows)
            texts = batch.column("text").to_pylist()
            known = [i for i, text in enumerate(texts) if scorer and text and any(map(str.isalpha, text))]
            # texts are scored about a million characters at a time
            ends = np.cumsum([len(texts[i]) for i in known], dtype=np.int64) // SCORED_CHARS
            for group in np.split(known, np.flatnonzero(np.diff(ends)) + 1) if known else []:
                logs = scorer.text_scores([texts[i] for i in group])
                top = logs.argmax(1)
                shares[group] = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
                for i, k in zip(group, top):
                    best[i] = names[k]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(best, pa.string()),
                                              pa.array(shares, pa.float64())], [*kept, "lang_pred", "score"])

    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.select(*kept).dtypes), "lang_pred string", "score double"])
    return docs.select(*kept, "text").mapInArrow(predict, schema)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold by the CRC-32 of its id's decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents outside a held-out fifth."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        proto = f.read()
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = in_fold(F.col("doc_id"), 5, 0)
    languages, probabilities = fit_pieces(docs.where(~held_out), proto)
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), languages, probabilities, proto)
