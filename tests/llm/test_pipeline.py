from corpus_pipeline import keep_known_languages


def test_without_labels_every_document_with_letters_stays(spark, tokenizers, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizers)
    rows = [(i, text, None) for i, text in enumerate(["some words", "日本", "12 !?", "", None, "é"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 5]
