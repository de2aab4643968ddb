"""SentencePiece ids, the token store and exact vector search."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heldout.llm.sentencepiece_codec import decode_documents, encode_documents, load_codec
from heldout.llm.token_store import PerfectHash, Shard, load_tokenizer, read_token_store, write_token_store
from heldout.llm.vector_search import nearest_vectors

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "  a", "x" + " " * 40 + "y", "a\n\tb \n  c", "ﬁ Ⅷ é 日本語 \U0001F600", "a" * 3000, "<s> <|endoftext|>",
       "it's  they'll go ", "the same words " * 3000]


@pytest.fixture(scope="module")
def codec():
    return load_codec(PIECES)


def test_piece_ids_equal_the_library(codec):
    library, rng = sentencepiece.SentencePieceProcessor(model_file=PIECES), random.Random(4)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 32_000)]
    texts = ODD + ["".join(rng.choices(pieces, k=20)) for _ in range(500)] + [
        "".join(rng.choices("aaabbst hei  -=. =_", k=60)) for _ in range(500)]
    ids, bounds = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [library.encode(t or "") for t in texts]
    assert codec.decode(ids, bounds) == [t or "" for t in texts]


def test_documents_to_pieces_and_back(spark, codec):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*ODD, "a▁b"])], "doc_id long, text string, piece_ids int")
    coded = encode_documents(docs, codec)
    assert {r.doc_id for r in coded.filter("NOT restored").collect()} == {len(ODD)}
    back = {r.doc_id: r.text for r in decode_documents(coded, codec).collect()}
    assert [back[i] for i in range(len(ODD))] == [t or "" for t in ODD]
    assert encode_documents(docs.limit(0), codec).count() == 0


def test_token_store_round_trip(spark, scratch):
    library = Tokenizer.from_file(BYTES)
    library.encode_special_tokens = True
    docs = spark.createDataFrame([(7 * i - 20, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, key int")
    write_token_store(docs.orderBy(F.desc("doc_id")), f"{scratch}/store", load_tokenizer(BYTES))
    start = 0
    for row, text in zip(read_token_store(spark, f"{scratch}/store").orderBy("doc_id").collect(), ODD, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.token_ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    found = {}
    for row in spark.read.parquet(f"{scratch}/store/shards").collect():
        shard = Shard(f"file:{scratch}/store", row.file, row.width)
        found |= {key: ids.tolist() for key in range(-40, 80) if (ids := shard.get(key)) is not None}
    assert sorted(found) == [7 * i - 20 for i in range(len(ODD))] and found[-20] == [2]


def test_token_store_of_no_rows_and_repeated_rows(spark, scratch):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    write_token_store(docs.limit(0), f"{scratch}/none", load_tokenizer(BYTES))
    assert read_token_store(spark, f"{scratch}/none").count() == 0
    write_token_store(docs, f"{scratch}/twice", load_tokenizer(BYTES))
    assert sorted(r.doc_id for r in read_token_store(spark, f"{scratch}/twice", with_ids=False).collect()) == [1, 1, 2]
    nulls = docs.unionByName(spark.createDataFrame([(None, "a b"), (None, "a b c")], docs.schema))
    write_token_store(nulls, f"{scratch}/nulls", load_tokenizer(BYTES))
    back = read_token_store(spark, f"{scratch}/nulls").collect()
    assert sorted((r.doc_id or 0, r.n_tokens, len(r.token_ids)) for r in back) == [(0, 3, 3), (0, 4, 4), (1, 3, 3), (1, 3, 3), (2, 2, 2)]


def test_token_store_notices_a_broken_index(spark, scratch):
    write_token_store(spark.range(50).selectExpr("id AS doc_id", "'x' AS text").coalesce(1), f"{scratch}/store", load_tokenizer(BYTES))
    file, width = spark.read.parquet(f"{scratch}/store/shards").select("file", "width").first()
    shard = Shard(f"file:{scratch}/store", file, width)
    places = np.arange(len(shard.keys))
    assert shard.rows_of(places).tolist() == places.tolist()
    shard.marks = shard.marks[::-1] ^ np.uint32(1)
    with pytest.raises(ValueError, match="does not find"):
        shard.rows_of(places)


def test_perfect_hash_numbers_each_key_once():
    keys = np.unique(np.random.default_rng(1).integers(-1 << 62, 1 << 62, 5000))
    assert sorted(PerfectHash.build(keys).numbers(keys)) == list(range(len(keys)))
    assert PerfectHash.build(keys[:0]).numbers(keys[:3]).tolist() == [-1] * 3


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [(i, (centres[i % 6] + 0.2 * rng.normal(size=8)).tolist()) for i in range(900)]
    vectors += [(1000, vectors[0][1]), (1050, vectors[0][1]), (1001, [0.0] * 8), (1100, [0.0] * 8)]
    odd = [(2000, None), (2050, []), (2001, [1.0, None] * 4), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (2100, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("id", F.lit(0))
    got = sorted(map(tuple, nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect()))
    whole, ids = np.floor(256 * np.array([v for _, v in vectors])).astype(int), np.array([i for i, _ in vectors])
    want = []
    for i, vector in zip(ids, whole, strict=True):
        if i % 50 == 0:
            scores = whole @ vector
            best = [n for n in np.lexsort((ids, -scores)) if ids[n] != i][:5]
            want += [(i, rank, ids[n], scores[n]) for rank, n in enumerate(best, 1)]
    assert got == sorted(want)
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_copies_of_the_queries_are_not_broadcast(spark):
    frame = spark.range(200).selectExpr("id AS vec_id", "array(id * 0.01D, 1D) AS embedding")
    plan = nearest_vectors(frame, F.col("vec_id") % 50 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_large_components_are_scored_exactly(spark):
    rng = np.random.default_rng(9)
    for size, rows in ((2.0e6, 400), (1e17, 300)):
        vectors = [(i, [float(size * x) for x in rng.normal(size=3)]) for i in range(rows)] + [(None, [1.0, 1.0, 1.0]), (5000, [size, 1.0, 0.0])]
        got = nearest_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
        whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors if i is not None}
        for query in (i for i in whole if i % 50 == 0):
            scores = sorted((-max(-(1 << 63) + 1, min((1 << 63) - 1, sum(a * b for a, b in zip(whole[query], v, strict=True)))), i)
                            for i, v in whole.items() if i != query)[:5]
            assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == scores
