import zlib

from crashlens.llm.shards import byte_balanced_shards
from tests.llm.helpers import empty_documents, odd_documents


def test_contiguous_gapless_and_balanced(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('é', int(id * 37 % 200)) as text")
    rows = sorted(byte_balanced_shards(docs, 16).collect())
    assert [r.doc_id for r in rows] == list(range(3000))
    assert [(r.size, r.text_crc32) for r in rows] == [(len(t) + 1, zlib.crc32(t)) for t in (("é" * (k * 37 % 200)).encode() for k in range(3000))]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for k in range(16):
        own = [r for r in rows if r.shard == k]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 16) <= 401


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = byte_balanced_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id in (0, 1)} == {(1, 0)}
    assert sorted((r.shard, r.slot) for r in rows) == sorted({(r.shard, r.slot) for r in rows})
    assert byte_balanced_shards(empty_documents(spark)).count() == 0
