"""The stages one after the other on the smallest data folder."""

from collections import Counter

from capflow.sources.tables import read_table
from corpus_pipeline import STAGES, run


def test_each_stage_takes_effect(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    counts, chars = [docs.count()], [sum(len(r.text) for r in docs.collect())]
    for _, stage in STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns
        counts.append(docs.count())
        chars.append(sum(len(r.text) for r in docs.collect()))
    assert counts[0] > counts[1] == counts[2] > counts[3]
    assert chars[1] > chars[2] > chars[3]
    assert len({r.text for r in docs.collect()}) <= counts[3]
    packed = run(spark, sf001).collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == Counter(r.doc_id for r in docs.collect())
