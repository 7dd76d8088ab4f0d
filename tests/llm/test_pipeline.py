import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, small_tables_dir):
    docs = spark.read.parquet(f"{small_tables_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, small_tables_dir)
    assert kept.columns == docs.columns
    rows = kept.collect()
    full = [r.text for r in rows if r.text]
    assert len(full) == len(set(full)) and {t for t in texts.values() if t} >= set(full)
    assert len(rows) > 0.8 * len(texts)
    clean = corpus_pipeline.redact_secrets(spark, docs, small_tables_dir)
    assert clean.columns == docs.columns
    changed = [r for r in clean.collect() if r.text != texts[r.doc_id]]
    assert all("[SECRET]" in r.text and r.n_chars == len(r.text) for r in changed)


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    text = {name: " ".join(f"{name}{i}" for i in range(30)) for name in "abcd"}
    rows = [(1, text["a"]), (1, text["a"]), (None, text["b"]), (None, text["b"]), (2, text["c"]), (3, text["c"])]
    rows += [(3, text["d"]), (None, text["a"]), (4, None), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(str, map(tuple, corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect())))
    want = [(1, text["a"]), (None, text["b"]), (2, text["c"]), (3, text["d"]), (4, None), (4, None), (None, "")]
    assert kept == sorted(map(str, want))
