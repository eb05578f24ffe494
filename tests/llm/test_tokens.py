"""Token counts and BPE against the tokenizer libraries."""

import os
import random

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm.bpe import WordEncoder, encode_batches, encode_documents, encoding_digests
from quarry.llm.token_counts import count_tokens, safe_parts

TEXTS = ["", "  ", "Hello,  World's we'LL 123 ١٢", "ΑΣ ΣΑΣ İstanbul", "a<|endoftext|>b <|startoftext|>", "é É ﬁ 漢字",
         "a" * 3001 + "!!!???", " lead", "trail ", "x\n\ny\tz"]


def random_texts(n: int) -> list[str]:
    draw = random.Random(0)
    parts = ["th", "e", " ", "  ", "ing", "É", "ß", "'s", "7", ".", "\n", "\U0001f600", "Z"]
    return ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(n)]


def test_bpe_equals_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        own = WordEncoder(f.read())
    library = Tokenizer.from_file(path)
    for text in TEXTS + random_texts(500):
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(own.encode(text)) == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_encoded_texts_go_on_before_the_whole_batch_is_encoded(tokenizer_dir):
    """A batch of 20 MB makes many small ones, with all rows in order."""
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    texts = ["some words " * (9_000 if i % 2 else i) for i in range(400)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [None, *range(1, 400)], "text": texts})
    made = list(encode_batches(iter([batch]), encoder, ["n", "decoded"], lambda ids, text: (len(ids), text)))
    assert max(x.nbytes for x in made) < 3 << 20
    rows = pa.Table.from_batches(made).to_pydict()
    assert rows["doc_id"] == [None, *range(1, 400)]
    assert rows["n"] == [t.count(" ") for t in texts]
    assert rows["decoded"] == [t.rstrip().replace("some", "some</w>").replace("words", "words</w>") for t in texts]


def test_parts_have_the_tokens_of_the_whole(tokenizer_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    for text in TEXTS + random_texts(500):
        parts = safe_parts(text, 5)
        assert sum(map(len, model.encode(parts))) == len(model.encode(text))


def test_encoding_of_odd_rows(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = encode_documents(odd_documents, path).collect()
    assert len(rows) == 8
    assert {r["doc_id"]: len(r["token_ids"]) for r in rows if r["doc_id"] in (1, 2, 3, 5)} == {1: 0, 2: 0, 3: 0, 5: 1}
    assert sorted(r["n_tokens"] for r in encoding_digests(odd_documents, path).collect()) == sorted(
        len(r["token_ids"]) for r in rows)
    assert encode_documents(no_documents, path).count() == 0


def test_counts_of_odd_rows(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = sorted(tuple(r) for r in count_tokens(odd_documents.where("doc_id IS NOT NULL"), path, 100).collect())
    texts = [(r["doc_id"], r["text"] or "") for r in odd_documents.where("doc_id IS NOT NULL").collect()]
    assert found == sorted((i, len(t.encode()), n := len(model.encode(t)), n > 100) for i, t in texts)
    assert count_tokens(no_documents, path).count() == 0
