"""Byte-level BPE, token files and word pieces against the tokenizer libraries and plain loops."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from marketflow.llm import byte_bpe, token_files
from marketflow.llm.queries import piece_counts, rank_file
from marketflow.llm.word_packing import pack, unpack
from marketflow.llm.word_pieces import PieceCounter, count_pieces

LETTERS = "aab eth  \n\t\x1c\x85 éß中文字🎉1289'stre.,!\0ABΩд"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(40))) for _ in range(400)]
    return [None, "", " ", "<|endoftext|> is text here", "the " * 300_000, "x" * 3000, *made, *made[:3]]


@pytest.fixture(scope="module")
def frame(spark, texts):
    return spark.createDataFrame([(len(texts) - i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")


def test_ids_are_those_of_tiktoken(frame, texts):
    ranks = rank_file()
    pairs = byte_bpe.BytePairs.load(ranks)
    other = tiktoken.Encoding("other", pat_str=byte_bpe.PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(frame, ranks), ranks).collect()}
    for i, text in enumerate(texts):
        row = got[len(texts) - i]
        assert row.token_ids == other.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    assert byte_bpe.encode(frame.limit(0), ranks).count() == 0


def test_prefix_tables_grow_and_change_in_place():
    pairs = byte_bpe.BytePairs.load(rank_file())
    rng = random.Random(2)
    for _ in range(60):
        word = lambda n: "".join(rng.choice("aetionshr") for _ in range(rng.randrange(n))).encode()
        table = byte_bpe.Prefixes(pairs, word(300) + b"a")
        table.append(word(9))
        start = rng.randrange(len(table.data))
        table.replace(start, min(len(table.data), start + rng.randrange(4)), word(6))
        assert table.last == byte_bpe.Prefixes(pairs, table.data).last
        assert b"".join(pairs.tokens[i] for i in table.ids()) == table.data


def test_packed_numbers_come_back():
    rng = np.random.default_rng(1)
    for turn in range(200):
        sizes = rng.integers(0, 300, rng.integers(0, 6))
        values = rng.integers(0, 2**64 - 1, int(sizes.sum()), np.uint64, endpoint=True) >> rng.integers(0, 64, int(sizes.sum())).astype(np.uint64)
        values = np.full_like(values, 2**64 - 1) if turn % 20 == 0 else values
        words, block_words = pack(values, sizes)
        assert block_words.sum() == len(words)
        assert (unpack(words, len(values)) == values).all()


def test_token_files_hold_all_ids_in_order(spark, frame, texts, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    other = Tokenizer.from_str(definition)
    other.encode_special_tokens = True
    token_files.write_tokens(frame, definition, f"file://{tmp_path}/tokens", end_id=0, file_ids=5000)
    got = sorted(token_files.read_tokens(spark, f"file://{tmp_path}/tokens").collect())
    assert len(got) == len(texts) and len(list((tmp_path / "tokens").glob("*.tokens"))) > 1
    start = 0
    for row, text in zip(got, reversed(texts)):
        ids = [*other.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_tokens(frame.limit(0), definition, f"file://{tmp_path}/none")
    assert token_files.read_tokens(spark, f"file://{tmp_path}/none").count() == 0


def greedy(word, first, later):
    """Pieces of the longest match at each place, or 0."""
    at, count = 0, 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in (later if at else first)), 0)
        if not end:
            return 0
        at, count = end, count + 1
    return count


def test_piece_counts_are_those_of_greedy_search(spark):
    rng = random.Random(4)
    piece = lambda: "".join(rng.choice("abc") for _ in range(rng.randrange(1, 6)))
    for _ in range(30):
        first, later = {piece() for _ in range(12)}, {piece() for _ in range(12)}
        counter = PieceCounter(first, later)
        for _ in range(300):
            word = "".join(rng.choice("abcd" if rng.random() < 0.02 else "abc") for _ in range(rng.randrange(1, 14)))
            assert counter[word] == greedy(word, first, later), (word, first, later)
    frame = spark.createDataFrame([("ab abd", 1), (None, 2), ("", 3)], "text string, n_words int")
    got = count_pieces(frame, ["a"], ["b"]).collect()
    assert [tuple(r)[1:] for r in got] == [(2, 3, 1), (0, 0, 0), (0, 0, 0)]


def test_every_word_is_covered_with_byte_pieces(spark, folder):
    rng = random.Random(6)
    piece = lambda: "".join(rng.choice("abé") for _ in range(rng.randrange(1, 6)))
    for _ in range(30):
        pieces = {"▁", *(rng.choice(["▁", ""]) + piece() for _ in range(15))}
        counter = PieceCounter([p for p in pieces if p[0] == "▁"], pieces, "▁", as_bytes=True)
        for _ in range(200):
            word = "".join(rng.choice("abé🎉▁" if rng.random() < 0.1 else "abé") for _ in range(rng.randrange(1, 14)))
            at, count, marked = 0, 0, "▁" + word
            while at < len(marked):
                end = next((e for e in range(len(marked), at, -1) if marked[at:e] in pieces), 0)
                count += 1 if end else len(marked[at].encode())
                at = end or at + 1
            assert counter[word] == count, (word, pieces)
    texts = ["ñado", "𓀀", "the", "中" * 50 + "𓀀", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    assert [tuple(r) for r in piece_counts(spark, folder).orderBy("doc_id").collect()] == [(0, 1, 3, 0), (1, 1, 5, 0), (2, 1, 1, 0), (3, 1, 55, 0), (4, 0, 0, 0)]
