"""Byte-level BPE against the tiktoken library, and token files by exact round trip."""

import random

import numpy as np
import pytest
import tiktoken

from pedalcast.llm import byte_bpe, token_files
from pedalcast.llm.queries import SPLIT_PATTERN, tokenizer_file

PARTS = ["a", "th", "the", "ing", " ", "  ", "\n", "\r\n", "é", "漢", "😀", "'s", "12", "²", "\x1c", "\x85", "---", "zzzz"]
# Made-up words on which capitals, marks and closing punctuation meet.
ODD_WORDS = ["IT'S' 'S. foo''S,", "İ. İİ, ﬁ. É! H̱. ẖ! a≠", "<|endoftext|>. x<|endoftext|>.", "×. a×, “a”, ß. ẞ, K.", "1.2. ½, _a_ a_ . .a.", "İS. ς. ΑΣ."]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    return [None, "", " ", "word " * 30_000, *("".join(pick.choices(PARTS, k=pick.randrange(20))) for _ in range(400))]


def test_encodes_as_tiktoken_and_decodes(rows, rank_file, texts):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(rank_file), special_tokens={})
    encoded = rows(texts).select("text", byte_bpe.encoder(rank_file, SPLIT_PATTERN, decode=True)("text").alias("both")).select("text", "both.*")
    for row in encoded.withColumn("again", byte_bpe.decoder(rank_file)("ids")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == bytes(row.again) == (row.text or "").encode()


def test_appending_and_editing_reuse_the_prefix(rank_file):
    encoder = byte_bpe.PrefixEncoder(byte_bpe.parse_ranks(rank_file))
    old = encoder.extend([], b"internationally")
    assert encoder.extend(old, b"internationallyminded") == encoder.extend([], b"internationallyminded")
    assert encoder.extend(old[:5], b"interwoven") == encoder.extend([], b"interwoven")


@pytest.mark.parametrize("values", [[0, 0], [0, 5], [0, 1, 1, 1, 900], list(range(0, 3000, 7)), [0] * 200 + [10**6]])
def test_boundaries_round_trip(values):
    bounds = token_files.Boundaries.encode(np.array(values))
    assert bounds.all().tolist() == values
    assert [bounds[i] for i in range(len(values))] == values


def test_token_files_keep_order_and_ids(spark, rows, rank_file, scratch_dir, texts):
    from tokenizers import Tokenizer

    texts = texts + ODD_WORDS
    json = tokenizer_file("word_bpe_49k.json").decode()
    token_files.write_token_files(rows(texts), f"{scratch_dir}/ids", json, end_id=1)
    found = token_files.read_token_files(spark, f"{scratch_dir}/ids").orderBy("doc_id").collect()
    library, start = Tokenizer.from_str(json), 0
    library.encode_special_tokens = True
    assert [row.doc_id for row in found] == list(range(len(texts)))
    for row, text in zip(found, texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_empty_table(spark, rows, rank_file, scratch_dir):
    empty = rows(["x"]).where("false")
    assert empty.select(byte_bpe.encoder(rank_file, SPLIT_PATTERN)("text")).count() == 0
    token_files.write_token_files(empty, f"{scratch_dir}/none", tokenizer_file("word_bpe_49k.json").decode(), end_id=1)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
