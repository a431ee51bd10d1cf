"""The corpus pipeline's stages, one by one and together, over small tables made up for the tests."""

import os

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import sentences

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory) -> str:
    """Good and bad texts in turn, then an exact copy, a near copy, a leak of a benchmark item, and texts without words."""
    folder = str(tmp_path_factory.mktemp("tables"))
    good, item = sentences(40, 150), sentences(1, 40, seed=9)[0]
    texts = [t for text in good for t in (text, " ".join(f"{w}$$$" for w in text.split()))]
    texts += [good[0].replace(" ", " \n"), good[1] + " end", f"{good[2]} {item} {good[3]}", None, ""]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(df) -> set[int]:
    return {r["doc_id"] for r in df.collect()}


def test_stages_drop_what_they_are_for(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    good, distinct, dissimilar, clean, _ = (stage for _, stage in corpus_pipeline.STAGES)
    assert ids(good(spark, docs, tables_dir)) & set(range(80)) == set(range(0, 80, 2))
    assert ids(docs) - ids(distinct(spark, docs, tables_dir)) == {80, 84}
    assert {80, 81} <= ids(docs) - ids(dissimilar(spark, docs, tables_dir))
    assert ids(docs) - ids(clean(spark, docs, tables_dir)) == {82}
    for stage in (good, distinct, dissimilar, clean):
        assert stage(spark, docs, tables_dir).columns == docs.columns


def test_the_whole_pipeline_encodes_good_documents_once(spark, tables_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, tables_dir).collect()}
    assert set(rows) - {83, 84} == set(range(0, 80, 2))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(r["n_tokens"] == len(library.encode(texts[i] or "", add_special_tokens=False).ids) for i, r in rows.items())
