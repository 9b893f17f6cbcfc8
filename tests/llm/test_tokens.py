"""Encoding, packing and token files against the tokenizers library itself."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyloom.llm import bpe, packing, token_files
from keyloom.llm.tokens import TextEncoder, tokenizer_path

PARTS = ["a", "b ", " ", "\n", "é", "'s", "1", "_", "\t", ".", "　", "Σ", "́", "\x1d", "<|",
         "<|endoftext|>", "²", "Ⅷ", "日本", "word "]
random.seed(1)
TEXTS = [None, "", "It's 12 words, isn't it?", " lead", "tail  ", "x " * 3000] + [
    "".join(random.choices(PARTS, k=random.randint(1, 14))) for _ in range(400)]


def as_bytes(ids):
    return np.array(ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_and_decoding_equal_the_library(name):
    library = Tokenizer.from_file(tokenizer_path(name))
    ranks = bpe.MergeRanks(tokenizer_path(name))
    by_model = TextEncoder(tokenizer_path(name))
    by_queue = TextEncoder(tokenizer_path(name), merge=ranks.encode_word)
    for text in TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert by_model.encode(text) == by_queue.encode(text) == as_bytes(ids), repr(text)
        assert ranks.decode(as_bytes(ids)) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_and_punctuation_after_them_need_no_pattern(name):
    library, encoder = Tokenizer.from_file(tokenizer_path(name)), TextEncoder(tokenizer_path(name))
    pattern, split = encoder.split_usual, []
    encoder.split_usual = lambda chunk: split.append(chunk) or pattern(chunk)
    text = "Some words, some (more) Wörter!? And_ dogs' 日本... it's' 12%, a²! e\u0301, x$$$"
    assert encoder.encode(text[:27]) == as_bytes(library.encode(text[:27], add_special_tokens=False).ids)
    assert not [chunk for chunk in split if chunk.strip()[:1].isalpha()]
    for end in range(len(text)):
        assert encoder.encode(text[:end]) == as_bytes(library.encode(text[:end], add_special_tokens=False).ids)


def test_pack_places_every_token_once_without_padding():
    lengths = [1, 1, 5000, 4096, 17, 300, 300, 9000]
    pieces = packing.pack(lengths, 4096)
    for doc, length in enumerate(lengths):
        own = sorted(p[1:3] for p in pieces if p[0] == doc)
        assert [start for start, _ in own] == list(np.cumsum([0] + [n for _, n in own])[:-1])
        assert sum(n for _, n in own) == length
    sizes = packing.rooms(sum(lengths), 4096)
    for sequence, size in enumerate(sizes):
        own = sorted((p[4], p[2]) for p in pieces if p[3] == sequence)
        assert sum(n for _, n in own) == size and (size == 4096 or size & (size - 1) == 0)
        assert [at for at, _ in own] == list(np.cumsum([0] + [n for _, n in own])[:-1])


def test_pack_documents_keeps_all_ids(documents):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents(TEXTS), path, group_tokens=500).collect()
    for doc, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert b"".join(bytes(p.ids) for p in own) == as_bytes(ids)
    assert packing.pack_documents(documents([]), path).count() == 0


def test_token_files_round_trip(spark, documents, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(token_files.encode_documents(documents(TEXTS), path), folder)
    starts = {r.doc_id: r for r in token_files.read_starts(spark, folder).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.token_checksums(
        token_files.read_tokens(spark, folder)).collect()}
    before = 0
    for doc, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_files.END_OF_DOCUMENT]
        assert (starts[doc].start, starts[doc].n_tokens) == (before, len(ids))
        assert sums[doc] == zlib.crc32(as_bytes(ids))
        before += len(ids)


def test_repeated_and_missing_ids_are_documents_of_their_own(spark, tmp_path):
    rows = [(None, "none"), (1, "one"), (1, "one"), (1, "another one"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in token_files.run_token_files(spark, str(tmp_path)).select("start", "n_tokens").collect())
    assert len(got) == len(rows)
    assert all(a[0] + a[1] == b[0] for a, b in zip(got, got[1:]))


def test_an_encoder_keeps_a_bounded_number_of_words():
    encoder = TextEncoder(tokenizer_path("word_bpe_49k.json"), merge=lambda word: [len(word)])
    most = 0
    for start in range(0, 400_000, 10_000):
        encoder.encode(" ".join("".join(chr(97 + n // 26**k % 26) for k in range(4)) for n in range(start, start + 10_000)))
        most = max(most, len(encoder))
    assert 100_000 < most <= 250_000
