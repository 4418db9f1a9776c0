"""The corpus pipeline and its stages on made-up documents, and operators on
tables without rows."""

from __future__ import annotations

import random

import corpus_pipeline
from marquee.llm import benchmark_overlap, byte_pair, jaccard_join, personal_data, quality, token_files, toxicity, vector_links
from tests.llm.conftest import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, n: int = 80) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(3, 8))) for _ in range(n))


def _corpus():
    """Made-up rows: 0 to 19 are clean, the others are there to be changed or dropped."""
    rows = [(k, _prose(k)) for k in range(20)]
    rows += [(100, _prose(1)), (101, _prose(2).replace(" ", "  ", 3) + " end"), (102, _prose(50, 13) + " " + _prose(51, 20)),
             (103, _prose(60) + " write to a.b@example.org"), (104, None), (105, "")]
    return [(k, text, "en", "made up", len(text or "")) for k, text in rows]


def test_one_document_of_each_group_stays_whole(spark):
    docs = spark.createDataFrame(_corpus(), SCHEMA)
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert plain(kept) == plain(docs.where("doc_id not in (100, 101)"))


def test_only_contaminated_documents_go(spark):
    docs = spark.createDataFrame(_corpus(), SCHEMA)
    items = spark.createDataFrame([(1, _prose(50, 13)), (2, _prose(99, 13)), (3, None)], "item_id long, text string")
    kept = benchmark_overlap.uncontaminated(docs, items)
    assert kept.columns == docs.columns and plain(kept) == plain(docs.where("doc_id <> 102"))


def test_pipeline_from_documents_to_ids(spark, scratch):
    spark.createDataFrame(_corpus(), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, _prose(50, 13))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    encoded = corpus_pipeline.run(spark, scratch)
    ranks = byte_pair.read_ranks()
    texts = {r[0]: bytes(r[2]).decode() for r in byte_pair.decode(encoded.select("doc_id", "ids"), ranks).collect()}
    want = {k: text or "" for k, text, *_ in _corpus() if k not in (100, 101, 102)}
    want[103] = want[103].replace("a.b@example.org", "[email]")
    assert texts == want
    assert all(r.n_tokens == len(r.ids) for r in encoded.collect())


def test_tables_without_rows(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    ranks = byte_pair.read_ranks()
    assert byte_pair.decode(byte_pair.encode(docs, ranks), ranks).collect() == []
    assert quality.score_quality(docs, quality.fit_quality(docs, labels)).collect() == []
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect() == []
    assert vector_links.link_vectors(vectors).collect() == []
    assert personal_data.find_personal_data(docs).collect() == []
    assert personal_data.mask_personal_data(docs).collect() == []
    files = token_files.write_token_files(docs, f"{scratch}/ids", token_files.read_definition())
    assert token_files.read_token_files(files).collect() == []
