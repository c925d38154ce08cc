"""Packing: every token once, no padding, the library's own ids, and neighbours that share words. Texts are made up."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ladderlake.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
THEMES = ["river boat water fish harbour", "stone wall brick mortar tower", "violin flute opera chorus tempo", "wheat barley plough harvest field"]


def made_up(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(THEMES[seed % 4].split()) for _ in range(n))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def tokens():
    with open(PATH, encoding="utf-8") as f:
        return packing.ByteTokens.from_text(f.read())


def test_ids_equal_the_tokenizer_library(library, tokens):
    draw = random.Random(5)
    alphabet = ["a", "The", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "1", "²", "'s", "'", "é", "漢", "<|endoftext|>", "!", "_", "👍🏽"]
    texts = ["".join(draw.choice(alphabet) for _ in range(draw.randrange(12))) for _ in range(4000)] + ["a" * 5000, " " * 300]
    for text in texts:
        assert tokens.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("room", [64, 2048])
def test_each_token_is_packed_once_without_padding(spark, library, room):
    rows = [(i, made_up(i, random.Random(i).randrange(1, 400))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, made_up(2, 9000)), (403, "same"), (403, "same"), (None, "no id"), (404, "other"), (404, "another")]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), PATH, 1, room).collect()
    expected = sorted((str(i), library.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows)
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        documents[str(p.doc_id)].append(p)
        assert len(p.ids) == 4 * p.length > 0
    for held in sequences.values():
        end = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= room and end & (end - 1) == 0
    # Rows that share an id are told apart by their number of tokens or are the same.
    whole = []
    for name, held in documents.items():
        n = sum(1 for i, _ in rows if str(i) == name)
        if n == 1:
            held.sort(key=lambda p: p.start)
            whole.append((name, np.frombuffer(b"".join(p.ids for p in held), dtype="<u4").tolist()))
            assert all(p.doc_tokens == len(whole[-1][1]) for p in held)
        else:
            assert sum(p.length for p in held) == sum(len(ids) for i, ids in expected if i == name)
    assert sorted(whole) == [x for x in expected if x[0] not in ("403", "404")]


def test_neighbours_share_words(spark):
    rows = [(i, made_up(i, 100)) for i in range(400)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), PATH, 1, 1024).collect()
    held = defaultdict(set)
    for p in pieces:
        held[p.sequence_id].add(p.doc_id % 4)
    assert np.mean([len(x) for x in held.values()]) < 1.5


def test_an_index_ranks_like_plain_bm25():
    draw = np.random.default_rng(1)
    docs = [draw.integers(0, 30, draw.integers(1, 40)).astype("<u2") for _ in range(25)]
    idf, average = draw.random(30), np.mean([len(d) for d in docs])
    shard = packing.Shard(docs, idf, average)
    query = np.unique(docs[3])
    plain = [sum(idf[t] * (d == t).sum() * 2.2 / ((d == t).sum() + 1.2 * (0.25 + 0.75 * len(d) / average)) for t in query) for d in docs]
    shard.unused[3] = False
    assert shard.neighbours(query).tolist() == sorted((i for i in range(25) if i != 3), key=lambda i: -round(plain[i], 9))


def test_empty_table_and_checksums(spark, scratch):
    from ladderlake.llm import queries
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH, 1).count() == 0
    spark.createDataFrame([(7, None, "kept out")], "doc_id long, text string, ids string").write.parquet(f"{scratch}/documents.parquet")
    got = [tuple(r) for r in queries.packed_sequences(spark, scratch).collect()]
    assert [r[:5] + r[6:] for r in got] == [(7, 0, 1, zlib.crc32(b"\1\0\0\0"), 1, 0)]
