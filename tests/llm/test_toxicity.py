"""The toxicity network learns every labelled document, on texts made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from livret.llm import toxicity


@pytest.fixture(scope="module")
def table(spark):
    """Toxic texts are all among the last of 10000 usable labels in order of their hash."""
    usable = spark.range(12_700).withColumnRenamed("id", "doc_id").where(toxicity.learned(F.col("doc_id")))
    ids = [r.doc_id for r in usable.orderBy(F.xxhash64("doc_id")).collect()]
    assert len(ids) > 10_000
    rows = [(i, f"plain words {i % 50} and " + ("zorgle" if at >= len(ids) - 1500 else "flowers"), "en",
             int(at >= len(ids) - 1500)) for at, i in enumerate(ids)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")


def test_every_label_is_learned(spark, table):
    net, thresholds = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"), 3000)
    new = spark.createDataFrame([(1, "some zorgle", "en"), (2, "some flowers", "en")], "doc_id bigint, text string, lang string")
    scores = {r.doc_id: r for r in toxicity.score_documents(new, net, thresholds).collect()}
    assert scores[1].rejected and scores[1].toxicity > 0.8 and scores[2].toxicity < 0.2


def test_pipeline_drops_what_any_label_shows(spark, table, tmp_path):
    table.select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    documents = table.selectExpr("doc_id", "text", "lang", "'web' AS source", "length(text) AS n_chars")
    kept = corpus_pipeline.drop_toxic(spark, documents, str(tmp_path))
    assert kept.where("text LIKE '%zorgle%'").count() == 0 and kept.where("text LIKE '%flowers%'").count() > 8000


def test_pipeline_learns_labels_that_others_hold_out(spark, tmp_path):
    held_out = spark.range(6000).withColumnRenamed("id", "doc_id").where(~toxicity.learned(F.col("doc_id")))
    documents = held_out.selectExpr("doc_id", "concat('plain words and ', if(doc_id % 4 = 0, 'zorgle', 'flowers')) AS text",
                                    "'en' AS lang", "'web' AS source", "25L AS n_chars")
    held_out.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, documents, str(tmp_path))
    assert kept.where("text LIKE '%zorgle%'").count() == 0 and kept.where("text LIKE '%flowers%'").count() > 800


def test_all_labelled_documents_set_thresholds(spark, table):
    few = table.where("toxic = 0").limit(200).union(table.where("toxic = 1").limit(toxicity.LEAST_POSITIVE))
    _, thresholds = toxicity.fit(few.drop("toxic"), few.select("doc_id", "toxic"))
    assert list(thresholds) == ["en"]


def test_no_text_is_shuffled_to_find_its_label(spark, table, tmp_path):
    table.write.parquet(str(tmp_path / "table"))
    stored = spark.read.parquet(str(tmp_path / "table"))
    labels = stored.where("doc_id % 3 = 0").select("doc_id", "toxic")
    words = toxicity.labelled_words(stored.drop("toxic"), labels, 3)
    assert words.count() == labels.count() and words.rdd.getNumPartitions() == 3
    below = words._jdf.queryExecution().executedPlan().toString().split("MapInArrow")[1]
    assert "Exchange" not in below[:below.index("FileScan")]


def test_more_tasks_do_not_make_more_rows(spark, monkeypatch):
    """Texts of thousands of words, made up for the test, are learned by one task and by many."""
    documents = spark.range(1000).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(1, 40), i -> concat('w', (id * 41 + i * 7) % 9000))) AS text", "'en' AS lang")
    labels = documents.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    map_in_arrow = type(documents).mapInArrow

    def rows_made(share):
        made = spark.sparkContext.accumulator(0)

        def counting(rows, function, schema):
            def counted(batches):
                for batch in function(batches):
                    made.add(batch.num_rows)
                    yield batch
            return map_in_arrow(rows, counted, schema)

        monkeypatch.setattr(type(documents), "mapInArrow", counting)
        toxicity.fit(documents, labels, share)
        return made.value

    alone = rows_made(1000)
    assert 0 < rows_made(100) < 1.1 * alone


def test_a_batch_of_long_texts_is_hashed_in_pieces(spark, monkeypatch):
    """A worker keeps what memory its largest piece took."""
    documents = spark.range(3000).selectExpr("id AS doc_id", "repeat('plain words ', 100) AS text", "'en' AS lang")
    steps, sizes = [], []
    frame, word_buckets = type(documents), toxicity.word_buckets
    run = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda self, step, schema: steps.append((self, step)) or run(self, step, schema))
    toxicity.labelled_words(documents, documents.selectExpr("doc_id", "0 AS toxic"), 1)
    [(rows, hashed)] = steps
    monkeypatch.setattr(toxicity, "word_buckets", lambda texts: sizes.append(texts.nbytes) or word_buckets(texts))
    found = list(hashed(iter(rows.toArrow().combine_chunks().to_batches())))
    assert sum(batch.num_rows for batch in found) == 3000
    assert max(sizes) < 1_000_000 < sum(sizes)
