"""The whole pipeline on a small corpus; its texts, insults included, are made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_others(spark, tmp_path):
    dice = random.Random(5)
    words = ["".join(dice.choice("abcdefghij") for _ in range(dice.randrange(3, 9))) for _ in range(400)]

    def prose(count):
        return " ".join(dice.choices(words, k=count)) + ". "

    passage, question = prose(60), prose(20)
    texts = {i: prose(80) for i in range(200)}
    toxic = {i: prose(20) + "you zzgrumbler zzsnark. " * 2 + prose(20) for i in range(200, 260)}
    texts |= toxic
    texts |= {300: texts[0], 301: prose(50) + passage, 302: prose(50) + passage + prose(5), 303: prose(30) + question, 304: None, 305: ""}
    docs = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(260)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns
        seen[name] = {row.doc_id: row.text for row in kept.collect()}
    clean = set(range(200))
    assert clean <= set(seen["toxicity"]) and not set(toxic) & set(seen["toxicity"])
    assert 300 not in seen["near_duplicates"] and clean <= set(seen["near_duplicates"])
    assert not any(passage[:-2] in (text or "") for text in seen["repeated_text"].values())
    assert all(seen["repeated_text"][i] == texts[i] for i in clean)
    assert 303 not in seen["decontamination"] and clean <= set(seen["decontamination"])
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in encoded.collect()} == set(seen["decontamination"])
