import random
import zlib

import numpy as np
import pytest
from rows import documents, odd_texts
from tokenizers import Tokenizer

from mercato.llm import tokens
from mercato.llm.bpe import ByteBpe, decode_documents, encode_documents
from mercato.llm.packing import pack
from mercato.llm.token_files import BLOCK, pack_ids, read_tokens, unpack_ids, write_tokens

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def mixed_texts(n=3000):
    rnd = random.Random(1)
    signs = list(" \n\t\r'sdtreavlmé1٣$.,Aß\xa0\x85\x1c​😀Kİ́")
    return ["".join(rnd.choices(signs, k=rnd.randint(1, 30))) for _ in range(n)] + [t or "" for t in odd_texts()]


def library_ids(name, texts):
    tokenizer = Tokenizer.from_str(tokens.tokenizer_file(name))
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_remembered_pieces_give_the_library_s_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK", 1000)
    monkeypatch.setattr(tokens, "REMEMBERED", 500)
    encoder, texts = tokens.Encoder(tokens.tokenizer_file(name)), mixed_texts()
    for text, ids in zip(texts, library_ids(name, texts)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text[:50]


def test_tokens_stay_apart_where_merging_their_bytes_says_so():
    bpe, rnd = ByteBpe(tokens.tokenizer_file(BYTES)), random.Random(3)

    def merged(data):
        ids = [bpe.ids[data[k: k + 1]] for k in range(len(data))]
        while ranks := [(bpe.merged[p], k) for k, p in enumerate(zip(ids, ids[1:])) if p in bpe.merged]:
            at = min(ranks)[1]
            ids[at: at + 2] = [bpe.ids[bpe.bytes[ids[at]] + bpe.bytes[ids[at + 1]]]]
        return ids

    short = [k for t, k in bpe.ids.items() if len(t) < 4]
    for left, right in zip(rnd.choices(short, k=20_000), rnd.choices(list(bpe.ids.values()), k=20_000)):
        assert bpe.apart(left, right) == (merged(bpe.bytes[left] + bpe.bytes[right]) == [left, right])
        assert bpe.apart(left, left) == (merged(bpe.bytes[left] * 2) == [left, left])


def test_rows_that_repeat_an_id_are_encoded_each(spark):
    docs = documents(spark, ["one text", "another text", None]).selectExpr("nullif(doc_id % 2, 1) doc_id", "text")
    vocabulary = tokens.tokenizer_file(BYTES)
    decoded = decode_documents(encode_documents(docs, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id is None, r.decoded) for r in decoded) == [(False, ""), (False, "one text"), (True, "another text")]


def test_trie_encoding_and_decoding_agree_with_the_library():
    bpe, texts = ByteBpe(tokens.tokenizer_file(BYTES)), mixed_texts()
    tokenizer = Tokenizer.from_str(tokens.tokenizer_file(BYTES))
    for text, ids in zip(texts, library_ids(BYTES, texts)):
        assert bpe.encode(text) == ids, text[:50]
        assert bpe.decode(ids) == text
        assert bpe.decode(ids[1:]) == tokenizer.decode(ids[1:], skip_special_tokens=False)


def test_documents_round_trip(spark):
    texts, vocabulary = odd_texts(), tokens.tokenizer_file(BYTES)
    rows = decode_documents(encode_documents(documents(spark, texts), vocabulary), vocabulary).collect()
    wanted = library_ids(BYTES, [t or "" for t in texts])
    assert {r.doc_id: (r.ids, r.decoded) for r in rows} == {k: (ids, texts[k] or "") for k, ids in enumerate(wanted)}


def test_packed_sequences_are_gapless_and_whole(spark):
    texts = odd_texts()
    rows = pack(documents(spark, texts), tokens.tokenizer_file(WORDS), end_id=1, length=64).orderBy("sequence_id", "offset").collect()
    found, place = {k: [] for k in range(len(texts))}, 0
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(place, 64)
        assert row.length == len(row.ids) // 4 > 0 and row.offset + row.length <= 64
        assert row.start == len(found[row.doc_id])
        found[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        place += row.length
    for k, ids in enumerate(library_ids(WORDS, [t or "" for t in texts])):
        assert found[k] == [*ids, 1]
    assert all(r.doc_tokens == len(found[r.doc_id]) for r in rows)


def test_blocks_round_trip():
    rnd = np.random.default_rng(2)
    for ids in ([], [0], [7] * 5000, [2**32 - 1, 0], rnd.integers(0, 50_000, 3 * BLOCK + 5), rnd.geometric(0.001, BLOCK) ** 2,
                rnd.integers(0, 2**32, 100)):
        ids = np.array(ids, np.uint32)
        packed = pack_ids(ids)
        assert (unpack_ids(packed) == ids).all() and len(unpack_ids(packed)) == len(ids)
        for first, last in ((0, 1), (5, 5000), (BLOCK, BLOCK + 1), (BLOCK - 1, 2 * BLOCK + 1), (4, 4)):
            assert (unpack_ids(packed, first, last) == ids[first:last]).all()


def test_token_files_are_in_order_and_read_back(spark, tmp_out):
    texts = odd_texts()
    write_tokens(documents(spark, texts), tokens.tokenizer_file(BYTES), 0, f"{tmp_out}/ids")
    rows, place = read_tokens(spark, f"{tmp_out}/ids").orderBy("doc_id").collect(), 0
    assert len(rows) == len(texts)
    for row, ids in zip(rows, library_ids(BYTES, [t or "" for t in texts])):
        assert (row.start, row.n_tokens) == (place, len(ids) + 1)
        assert zlib.crc32(row.ids) == zlib.crc32(np.array([*ids, 0], "<u4").tobytes())
        place += row.n_tokens


def test_empty_tables(spark, tmp_out):
    none = documents(spark, [])
    assert pack(none, tokens.tokenizer_file(WORDS), 1).count() == 0
    write_tokens(none, tokens.tokenizer_file(BYTES), 0, f"{tmp_out}/none")
    assert read_tokens(spark, f"{tmp_out}/none").count() == 0
    assert encode_documents(none, tokens.tokenizer_file(BYTES)).count() == 0
