"""The whole pipeline over invented documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from martforge.llm.common import read_table

# Made-up prose in languages that no document is labelled with.
FOREIGN = [
    "De oude man liep elke ochtend langs het water naar de markt om daar vers brood en een krant te kopen. Zijn hond bleef altijd bij de brug "
    "staan en keek naar de boten die langzaam voorbij voeren. Als het regende ging hij toch naar buiten want hij vond dat slecht weer niet bestond.",
    "Il vecchio camminava ogni mattina lungo il fiume fino al mercato per comprare il pane fresco e un giornale. Il suo cane restava sempre vicino "
    "al ponte e guardava le barche che passavano lentamente. Quando pioveva usciva lo stesso perché diceva che il brutto tempo non esiste.",
]


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, tmp_path):
    # Made-up prose: distinct words between function words.
    prose = lambda i: " ".join(f"the w{i}x{j} of the{i} k{j * i}" for j in range(60))
    rows = [(i, prose(i), "en", "web", len(prose(i))) for i in range(1, 9)]
    rows += [(20, prose(3), "en", "web", 1), (21, "too short", "en", "web", 1), (22, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(1, 9))


def test_language_stage_drops_foreign_prose_of_any_length(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "text", "lang")
    docs = corpus_pipeline.keep_quality(spark, docs, "").cache()
    foreign = [(-1 - i, " ".join([text] * n), None) for i, (text, n) in enumerate((t, n) for t in FOREIGN for n in (1, 20))]
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(spark.createDataFrame(foreign, docs.schema)), "")
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert min(ids) >= 0 and len(ids) >= 0.99 * docs.count()


def test_language_stage_keeps_everything_without_labels(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(FOREIGN)], "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == len(FOREIGN)
