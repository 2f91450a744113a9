"""Token ids against the public tokenizer libraries, and exact round trips."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from cyclewise.llm import bpe, token_files

PARTS = ["  ", " ", "\n", "\t", "a", "The", "'s", "é", " ", "\x1c", "12", "½", "一", "!", "...", "😀", " \n", "ion", "\x85", "　"]


@pytest.fixture(scope="module")
def encoder(tokenizers):
    return bpe.PrefixEncoder(bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken")))


@pytest.fixture(scope="module")
def tiktoken_ids(encoder):
    import tiktoken

    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    return own.encode_ordinary


def mixed(seed, n=400):
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 25))) for _ in range(n)]


def test_ids_equal_those_of_tiktoken(encoder, tiktoken_ids):
    texts = bpe.text_encoder(encoder)
    for text in mixed(1) + ["x" * 3000, "<|endoftext|> is plain text"]:
        ids = np.frombuffer(texts.ids(text), "<u4").tolist()
        assert ids == tiktoken_ids(text), repr(text)
        assert encoder.decode(ids) == text.encode()


def test_appending_and_replacing_give_the_table_of_the_whole(encoder):
    draw = random.Random(2)
    for _ in range(60):
        data = bytes(draw.choices(b"thenrsaio ", k=draw.randint(0, 300)))
        cut = draw.randint(0, len(data))
        known = encoder.append(encoder.prefixes(data[:cut]), data[cut:])
        assert known.last == encoder.prefixes(data).last
        start = draw.randint(0, len(data))
        stop = draw.randint(start, min(len(data), start + 5))
        edited = encoder.replace(known, start, stop, new := bytes(draw.choices(b"the", k=draw.randint(0, 4))))
        assert edited.data == data[:start] + new + data[stop:]
        assert edited.last == encoder.prefixes(edited.data).last


def test_digests_of_odd_rows(odd_docs, no_docs, tokenizers, tiktoken_ids):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    out = bpe.encode_and_decode(odd_docs, path).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    assert len(out) == odd_docs.count()
    for row in out:
        ids = tiktoken_ids(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
    assert bpe.encode_and_decode(no_docs, path).count() == 0


def test_blocks_come_back_exactly():
    draw = np.random.default_rng(3)
    for _ in range(200):
        ids = draw.integers(0, 2 ** int(draw.integers(1, 33)), int(draw.integers(1, 3000)), dtype=np.uint64).astype("<u4")
        ids[:: int(draw.integers(5, 50))] = 2**32 - 1
        starts, blocks = token_files.pack(ids)
        assert (token_files.unpack(starts, blocks) == ids).all()
        assert (token_files.unpack_block(blocks, starts[-1]) == ids[(len(starts) - 1) * token_files.BLOCK :]).all()
    same = np.full(token_files.BLOCK, 7, "<u4")
    assert len(token_files.pack_block(same)) == token_files.HEADER.itemsize


def test_files_hold_all_documents_in_order(spark, odd_docs, no_docs, tokenizers, scratch, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = sorted(odd_docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or ""))
    token_files.write(odd_docs, f"{scratch}/ids", path, 2)
    out = sorted(token_files.documents(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"])
    start = 0
    assert len(out) == len(rows)
    for row, got in zip(rows, out):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        assert got.asDict() == {
            "doc_id": row["doc_id"], "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(np.array(ids, "<u4").tobytes()),
        }
        start += len(ids)
    token_files.write(no_docs, f"{scratch}/none", path, 2)
    assert token_files.documents(spark, f"{scratch}/none").count() == 0
