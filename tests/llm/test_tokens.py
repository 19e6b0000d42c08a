import base64
import hashlib
import os
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from steerage.llm import byte_bpe, wavelet
from tests.llm.corpus import ODD_TEXTS, documents, invented_texts

FOLDER = os.environ["TOKENIZER_DIR"]
SPACED = ["a   b", "a  \n", "x\n\n\n", "\n\n a\n", "tab\t\tq \t z", "a \t x", "don't 12's", "<|endoftext|> hi", " " * 50, "x" * 3000, "a\n\n\tb c", "end \n\n"]
TEXTS = ODD_TEXTS + SPACED + invented_texts(5, 40) + ODD_TEXTS + SPACED


def test_ids_and_bytes_equal_the_public_encoder(spark):
    path = os.path.join(FOLDER, byte_bpe.RANKS_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode_documents(documents(spark, TEXTS), path).orderBy("doc_id").collect()
    for text, row in zip(TEXTS, rows, strict=True):
        ids = np.array(public.encode_ordinary(text or ""), dtype="<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest()), text
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_perfect_hash_has_one_slot_per_token():
    tokens = [bytes([value]) for value in range(256)] + [b"ab", b"abc", b"the"]
    table = byte_bpe.PerfectHash(tokens)
    assert sorted(table.slots) == list(range(len(tokens)))
    assert [table.find(token) for token in tokens] == list(range(len(tokens)))
    assert table.find(b"unknown") == -1


def test_shard_files_give_back_every_document(spark, scratch_dir):
    path = os.path.join(FOLDER, wavelet.TOKENIZER_FILE)
    public = Tokenizer.from_file(path)
    public.encode_special_tokens = True
    wavelet.write_shards(documents(spark, TEXTS), path, f"{scratch_dir}/shards")
    rows = wavelet.read_shards(spark, f"{scratch_dir}/shards").orderBy("doc_id").collect()
    start = 0
    for text, row in zip(TEXTS, rows, strict=True):
        ids = np.array(public.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_matrix_access_count_and_select():
    ids = np.random.default_rng(1).integers(0, 50_257, 9000).astype(np.uint16) % np.uint16(700)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.tokens() == ids).all()
    assert [matrix.access(at) for at in (0, 4095, 4096, 8999)] == ids[[0, 4095, 4096, 8999]].tolist()
    assert matrix.count(5) == (ids == 5).sum() and matrix.count(5, 4000) == (ids[:4000] == 5).sum()
    assert [matrix.select(5, nth) for nth in range(matrix.count(5))] == np.flatnonzero(ids == 5).tolist()
    assert matrix.count(60_000) == 0 and wavelet.WaveletMatrix.build(ids[:0]).tokens().size == 0


def test_empty_tables(spark, scratch_dir):
    docs = documents(spark, ["a"]).where(F.lit(False))
    assert byte_bpe.encode_documents(docs, os.path.join(FOLDER, byte_bpe.RANKS_FILE)).count() == 0
    wavelet.write_shards(docs, os.path.join(FOLDER, wavelet.TOKENIZER_FILE), f"{scratch_dir}/none")
    assert wavelet.read_shards(spark, f"{scratch_dir}/none").count() == 0
