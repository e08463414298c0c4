import corpus_pipeline
from haulmetrics.llm import packing
from haulmetrics.llm.common import table


def test_stages_keep_the_columns_of_documents_and_end_in_packed_sequences(spark, sf001, tokenizers):
    docs = table(spark, sf001, "documents")
    before = docs.count()
    for name, function in corpus_pipeline.STAGES[:-1]:
        out = function(spark, docs, sf001)
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        docs = out
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0 < len(kept) < before
    packed = corpus_pipeline.run(spark, sf001)
    rows = packed.collect()
    assert {p.doc_id for r in rows for p in r.pieces} == kept
    assert all(len(r.ids) == packing.ID_BYTES * sum(p.length for p in r.pieces) for r in rows)
