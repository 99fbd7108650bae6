import random

from lakecurate.llm import toxicity as t


def made_up_documents(count):
    """Invented documents; toxic ones hold invented insults in some sentences, with changing endings."""
    dice = random.Random(6)
    plain = ["".join(dice.choice("abcdeimnorst") for _ in range(dice.randrange(2, 9))) for _ in range(800)]
    insults = ["grumbel", "Vroxan", "sklimp"]
    rows, labels = [], []
    for i in range(count):
        toxic = int(dice.random() < 0.2)
        sentences = [[dice.choice(plain) for _ in range(dice.randrange(3, 15))] for _ in range(dice.randrange(1, 30))]
        for _ in range(2 * toxic):
            sentence = dice.choice(sentences)
            sentence.insert(dice.randrange(len(sentence) + 1), dice.choice(insults) + dice.choice(["", "o", "ing", "ex"]))
        rows.append((i, ". ".join(map(" ".join, sentences)) + ".", "score"))
        labels.append((i, toxic))
    return rows, labels


def test_held_out_documents_are_told_apart(spark):
    rows, labels = made_up_documents(900)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    frame = spark.createDataFrame([*labels, labels[0], (5000, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    scored = t.score_documents(docs, t.train(docs, frame)).select("doc", "score", "offending", t.held_out(
        t.F.col("doc.doc_id")).alias("held_out")).collect()
    held = [row for row in scored if row.held_out]
    truth = dict(labels)
    right = sum((row.score >= t.THRESHOLD) == bool(truth[row.doc.doc_id]) for row in held)
    assert len(held) > 200 and right / len(held) > 0.97
    for row in held:
        for found in row.offending:
            assert row.doc.text[found.start:].startswith(found.sentence)
        if truth[row.doc.doc_id] and row.score >= t.THRESHOLD:
            assert any(insult in found.sentence.lower() for found in row.offending
                       for insult in ("grumbel", "vroxan", "sklimp"))
    kept = t.without_toxic(docs, frame)
    assert kept.columns == docs.columns and 600 < kept.count() < 800


def test_odd_rows_and_tables(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, " .\n! "), (2, "word " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = t.train(docs, labels)
    assert model.weights == {}
    assert [row.score for row in t.score_documents(docs, model).collect()] == [0.0] * 4
    model = t.Model({"bad": 9.0}, -5.0)
    assert t.score_documents(docs.limit(0), model).count() == 0
    rows = t.score_documents(docs, model).collect()
    assert [row.score for row in rows if not (row.doc.text or "").startswith("word")] == [0.0] * 3


def test_length_alone_rejects_no_document(spark):
    # The sentences and the insult are made up for the test.
    model = t.Model({"grumbel": 16.0, "doubtful": 2.0}, -8.8, clean_mean=0.001, clean_deviation=0.01)
    harmless = "They walked home along the river. " * 50_000
    doubtful = "They walked home along the river. A doubtful plan. " * 25_000
    docs = spark.createDataFrame([(1, harmless), (2, doubtful), (3, "You grumbel. " * 20 + harmless), (4, "You grumbel.")],
                                 "doc_id long, text string")
    scores = {row.doc.doc_id: row.score for row in t.score_documents(docs, model).collect()}
    assert 0 < scores[1] < scores[2] < 0.01
    assert min(scores[3], scores[4]) > t.THRESHOLD


def test_background_of_a_fitted_model_covers_long_clean_texts(spark):
    rows, labels = made_up_documents(900)
    model = t.train(spark.createDataFrame(rows, "doc_id long, text string, score string"),
                    spark.createDataFrame(labels, "doc_id long, toxic int"))
    toxic = dict(labels)
    long_text = " ".join(text for i, text, _ in rows if not toxic[i]) * 5  # some 50,000 sentences
    assert t.score_documents(spark.createDataFrame([(long_text,)], "text string"), model).first().score < 0.1
