import corpus_pipeline
from tests.llm.helpers import empty_documents, odd_documents


def test_stages_keep_the_columns_and_their_decisions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).cache()
        assert out.columns == docs.columns, name
        assert 0 < out.count() <= docs.count()
        docs = out
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {r.doc_id for r in docs.collect()}


def test_stages_on_odd_and_empty_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = odd_documents(spark)
    ids = {r.doc_id for r in docs.collect()}
    blank = {r.doc_id for r in docs.where("text IS NULL OR text RLIKE '^\\\\s*$'").collect()}
    for table in (docs, empty_documents(spark)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, table, folder)
            assert out.columns == table.columns, name
            left = [r.doc_id for r in out.collect()]
            if name == "near duplicates" and ids:
                assert sorted(left) == sorted(ids - blank | {min(blank)})
            else:
                assert set(left) == ids, name
        encoded = corpus_pipeline.encode(spark, table, folder).collect()
        assert {r.doc_id for r in encoded} == ids
        ids, blank = set(), set()
