"""Toxicity scores from a small recurrent network, trained in numpy on labelled documents.

Every word enters as the embedding of its hash, next to the mean embedding of its character trigrams. A gated
recurrent network reads a window of words in both directions, attention pools its states, and a logistic output gives
the window's logit. A text is scored over all its overlapping windows; the highest one counts.

Labels hold for whole documents, while few of their windows may show why. After a first pass, training therefore uses
the window that scores highest in each document, and another one drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language_id import in_fold
from quarry.llm.text_arrays import text_slices, word_hashes
from quarry.workspace import table_path

#: Words of a window, and words from one window's start to the next.
WINDOW, STRIDE = 48, 32
WORD_ROWS, TRIGRAM_ROWS, WIDTH, STATES = 8192, 4096, 8, 10
#: Bounds of the labelled sample that the network is fitted on: documents per label, and characters of each.
SAMPLE_PER_LABEL = 1200
SAMPLE_CHARS = 12_000
EPOCHS = 9
THRESHOLD = 0.7

#: Punctuation and digits separate words here; bytes of other alphabets belong to words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 0x20
_PLAIN[ord("A"):ord("Z") + 1] += 32


def word_inputs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of all words and of all trigrams, the first trigram of every word, and the first word of every
    text (one more at the end). A trigram is centred on each byte of a word; a space stands beyond the word's ends."""
    plain = _PLAIN[data]
    words, starts, first = word_hashes(plain, offsets)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), starts, first
    inside = np.flatnonzero(plain != 0x20)
    codes = np.concatenate([[0x20], plain, [0x20]]).astype(np.int64)
    codes = (codes[inside] * 961 + codes[inside + 1] * 31 + codes[inside + 2] * 7919) % TRIGRAM_ROWS
    return (words % np.uint64(WORD_ROWS)).astype(np.int64), codes, np.searchsorted(inside, starts), first


def column_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``word_inputs`` of a whole column, made from slices of it so that only the results are held."""
    words, trigrams, starts, first = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [], [np.zeros(1, np.int64)]
    for _, _, data, offsets in text_slices(texts):
        some_words, some_trigrams, some_starts, some_first = word_inputs(data, offsets)
        starts.append(some_starts + sum(map(len, trigrams)))
        first.append(some_first[1:] + sum(map(len, words)))
        words.append(some_words.astype(np.int32))
        trigrams.append(some_trigrams.astype(np.int32))
    return np.concatenate(words), np.concatenate(trigrams), np.concatenate(starts), np.concatenate(first)


def window_places(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of every window (-1 past the text's end) and the text that each window belongs to. Windows cover
    all words of a text and overlap; a text without words has none."""
    sizes = np.diff(first)
    counts = np.where(sizes > 0, np.maximum(1, -(-(sizes - (WINDOW - STRIDE)) // STRIDE)), 0)
    owners = np.repeat(np.arange(len(sizes)), counts)
    turn = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = (first[owners] + turn * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(places < first[owners + 1][:, None], places, -1), owners


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class WindowNet:
    """Bidirectional gated recurrent network with attention pooling; single precision."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)

        def weights(*shape: int, scale: float) -> np.ndarray:
            return draw.normal(0, scale, shape).astype(np.float32)

        self.p = {
            "word": weights(WORD_ROWS, WIDTH, scale=0.1), "trigram": weights(TRIGRAM_ROWS, WIDTH, scale=0.3),
            "input": weights(2, 2 * WIDTH, 3 * STATES, scale=0.3), "bias": np.zeros((2, 1, 3 * STATES), np.float32),
            "state": weights(2, STATES, 3 * STATES, scale=0.25), "attend": weights(2 * STATES, scale=0.3),
            "out": weights(2 * STATES, scale=0.3), "offset": np.zeros(1, np.float32),
        }
        #: Scale and shift that turn a text's highest logit into its log-odds.
        self.scale, self.shift = 1.0, 0.0

    def embed(self, words: np.ndarray, trigrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Input vectors of words."""
        sizes = np.diff(starts, append=len(trigrams))[:, None].astype(np.float32)
        return np.hstack([self.p["word"][words], np.add.reduceat(self.p["trigram"][trigrams], starts) / sizes])

    def forward(self, inputs: np.ndarray, places: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows. ``inputs`` holds each word's gate inputs, [direction, word, gates]; ``keep`` gets what
        the gradients need."""
        n, h = len(places), STATES
        held = np.zeros((2, n, h), np.float32)
        states = np.zeros((WINDOW, n, 2 * h), np.float32)
        shown = (places >= 0).astype(np.float32)
        for t in range(WINDOW):
            at = (t, WINDOW - 1 - t)
            gates = np.stack([inputs[0, places[:, at[0]]], inputs[1, places[:, at[1]]]])
            past = held @ self.p["state"]
            zr = _sigmoid(gates[..., :2 * h] + past[..., :2 * h])
            new = np.tanh(gates[..., 2 * h:] + zr[..., h:] * past[..., 2 * h:])
            mask = np.stack([shown[:, at[0]], shown[:, at[1]]])[..., None]
            if keep is not None:
                keep.append((held, zr, new, past[..., 2 * h:], mask))
            held = held + mask * (1 - zr[..., :h]) * (new - held)
            states[at[0], :, :h], states[at[1], :, h:] = held
        marks = np.where(shown.T > 0, states @ self.p["attend"], -np.inf)
        share = np.exp(marks - marks.max(0))
        share /= share.sum(0)
        pooled = (share[..., None] * states).sum(0)
        if keep is not None:
            keep.append((states, share, pooled))
        return pooled @ self.p["out"] + self.p["offset"]

    def gate_inputs(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.p["input"] + self.p["bias"]

    def gradients(self, vectors: np.ndarray, places: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log-loss by parameter, and by input vector."""
        keep: list = []
        logits = self.forward(self.gate_inputs(vectors), places, keep)
        states, share, pooled = keep.pop()
        h, p = STATES, self.p
        by_logit = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        by_pooled = by_logit[:, None] * p["out"]
        by_share = (states * by_pooled).sum(-1)
        by_mark = share * (by_share - (share * by_share).sum(0))
        by_states = share[..., None] * by_pooled + by_mark[..., None] * p["attend"]
        out = {"out": pooled.T @ by_logit, "offset": by_logit.sum(keepdims=True),
               "attend": np.einsum("tn,tnh->h", by_mark, states), "state": np.zeros_like(p["state"])}
        by_gates = np.zeros((2, len(vectors), 3 * h), np.float32)
        by_held = np.zeros((2, len(places), h), np.float32)
        for t in reversed(range(WINDOW)):
            held, zr, new, past, mask = keep[t]
            at = (t, WINDOW - 1 - t)
            by_held = by_held + np.stack([by_states[at[0], :, :h], by_states[at[1], :, h:]])
            z, r = zr[..., :h], zr[..., h:]
            step = by_held * mask
            by_new = step * (1 - z) * (1 - new**2)
            by_z = -step * (new - held) * z * (1 - z)
            by_r = by_new * past * r * (1 - r)
            by_past = np.concatenate([by_z, by_r, by_new * r], -1)
            out["state"] += held.transpose(0, 2, 1) @ by_past
            by_held = by_held * (1 - mask * (1 - z)) + by_past @ p["state"].transpose(0, 2, 1)
            now = np.concatenate([by_z, by_r, by_new], -1)
            for d in (0, 1):  # a word stands once in a window, and each window has words of its own here
                by_gates[d, places[:, at[d]]] += now[d] * mask[d]
        out["input"] = vectors.T @ by_gates
        out["bias"] = by_gates.sum(1, keepdims=True)
        return out, (by_gates @ p["input"].transpose(0, 2, 1)).sum(0)

    def window_logits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logits of all windows of some texts, and the text that each window belongs to."""
        words, trigrams, starts, first = word_inputs(data, offsets)
        if not len(words):
            return np.zeros(0), np.zeros(0, np.int64)
        inputs = self.gate_inputs(self.embed(words, trigrams, starts))
        places, owners = window_places(first)
        return np.concatenate([self.forward(inputs, places[b:b + 4096]) for b in range(0, len(places), 4096)]), owners

    def score_texts(self, column: pa.Array) -> np.ndarray:
        """Highest window logit of each text; minus infinity for texts without words."""
        out = np.full(len(column), -np.inf)
        for i, _, data, offsets in text_slices(column, 1 << 18):
            logits, owners = self.window_logits(data, offsets)
            np.maximum.at(out, i + owners, logits)
        return out


def _sums_by_row(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(rows, v, count) for v in values.T], 1).astype(np.float32)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 3, epochs: int = EPOCHS) -> WindowNet:
    """Fit a network on texts with 0/1 labels. A quarter of the texts only sets the scale of the scores: the cut that
    separates them best gets the score ``THRESHOLD``."""
    net, draw = WindowNet(seed), np.random.default_rng(seed)
    fitted = np.arange(len(labels)) % 4 > 0
    words, trigrams, starts, first = column_inputs(texts)
    ends = np.append(starts[1:], len(trigrams))
    places, owners = window_places(first)
    of_class = [np.flatnonzero(fitted[owners] & (labels[owners] == c)) for c in (0, 1)]
    if min(map(len, of_class)) == 0:
        return net
    tops = np.zeros(0, np.int64)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    steps = 0
    for epoch in range(epochs):
        chosen = draw.permutation(np.flatnonzero(fitted[owners]))
        chosen = chosen[np.unique(owners[chosen], return_index=True)[1]]  # one window of each text, at random
        if epoch in (2, 5):
            logits = np.concatenate([net.window_logits(d, o)[0] for _, _, d, o in text_slices(texts, 1 << 18)])
            order = np.lexsort((-logits, owners))
            tops = order[np.unique(owners[order], return_index=True)[1]]
        if epoch >= 2:
            chosen = np.concatenate([chosen[labels[owners[chosen]] == 0], tops[fitted[owners[tops]]]])
        else:
            chosen = np.concatenate([draw.choice(of_class[1], 3 * len(chosen)), draw.choice(of_class[0], 3 * len(chosen))])
        for part in np.array_split(draw.permutation(chosen), max(1, len(chosen) // 128)):
            used = places[part]
            real = used >= 0
            own = used[real]  # each place becomes a vector of its own, and the one after them stands for no word
            local = np.full(used.shape, len(own))
            local[real] = np.arange(len(own))
            sizes = ends[own] - starts[own]
            begins = np.cumsum(sizes) - sizes
            chars = trigrams[np.arange(sizes.sum()) + np.repeat(starts[own] - begins, sizes)]
            vectors = np.vstack([net.embed(words[own], chars, begins), np.zeros((1, 2 * WIDTH), np.float32)])
            local[~real] = -1
            found, by_vector = net.gradients(vectors, local, labels[owners[part]])
            found["word"] = _sums_by_row(words[own], by_vector[:-1, :WIDTH], WORD_ROWS)
            by_char = np.repeat(by_vector[:-1, WIDTH:] / sizes[:, None], sizes, 0)
            found["trigram"] = _sums_by_row(chars, by_char, TRIGRAM_ROWS)
            steps += 1
            rate = 0.01 * np.sqrt(1 - 0.999**steps) / (1 - 0.9**steps) * (1 - 0.8 * epoch / epochs)
            for k, g in found.items():  # Adam
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                net.p[k] -= rate * m / (np.sqrt(v) + 1e-7)
    _set_scale(net, net.score_texts(texts)[~fitted], labels[~fitted])
    return net


def _set_scale(net: WindowNet, logits: np.ndarray, labels: np.ndarray) -> None:
    """Put the score ``THRESHOLD`` where the harmonic mean of precision and recall is highest."""
    known = np.isfinite(logits)
    order = np.argsort(-logits[known])
    ranked, hits = logits[known][order], np.cumsum(labels[known][order])
    if not len(ranked) or not hits[-1]:
        return
    k = int(np.argmax(2 * hits / (np.arange(1, len(ranked) + 1) + hits[-1])))
    cut = 0.7 * ranked[k] + 0.3 * ranked[min(k + 1, len(ranked) - 1)]
    net.shift = float(np.log(THRESHOLD / (1 - THRESHOLD)) - net.scale * cut)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> WindowNet:
    """Train on about ``per_label`` labelled documents of each label. A limit on the hash of their ids, which follows from the
    number of labels, chooses them where they lie. Null ids, labels and texts are passed over.

    Texts of at most ``SAMPLE_CHARS`` characters are used; if a label has none among those chosen, the beginnings of longer
    ones. If a label has no text at all, nothing can be learned and every document scores 0.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    wanted = F.when(F.col("toxic") == 1, per_label / sizes.get(1, 1)).otherwise(per_label / sizes.get(0, 1))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # the limit only proves that the rows can go to every task: the hash lets through far fewer
    chosen = known.where(share < wanted).limit(8 * per_label)
    sample = (docs.where("text IS NOT NULL").select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"), (
        F.length("text") > SAMPLE_CHARS).alias("cut")).join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"]))
    whole = set(sample["toxic"][~sample["cut"].astype(bool)])
    sample = sample[~sample["cut"].astype(bool) | ~sample["toxic"].isin(whole)]
    if sample["toxic"].nunique() < 2:
        net = WindowNet()
        net.scale, net.shift = 0.0, -30.0
        return net
    return train(pa.array(sample["text"], pa.large_string()), sample["toxic"].to_numpy(np.float32))


def score_toxicity(docs: DataFrame, net: WindowNet) -> DataFrame:
    """Columns of ``docs`` with score (0 to 1) and predicted (1 from a score of 0.7 on).

    A text that is null, empty or without letters scores 0. Columns named score or predicted are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(net, batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores),
                                              pa.array((scores >= THRESHOLD).astype(np.int32))],
                                             [*kept, "score", "predicted"])

    schema = ", ".join([*(f"`{c}` {t}" for c, t in docs.select(*kept).dtypes), "score double", "predicted int"])
    return docs.select(*kept).mapInArrow(score, schema)


def _scores(net: WindowNet, column: pa.Array) -> np.ndarray:
    logits = net.score_texts(column)
    return np.where(np.isfinite(logits), _sigmoid(net.scale * logits + net.shift), 0.0)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside a held-out third."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = in_fold(F.col("doc_id"), 3, 1)
    net = fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out))
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), net)
    return scored.drop("text")
