import numpy as np

from corpus_pipeline import cut_repeated_passages, drop_near_duplicates, drop_poor_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    pick = np.random.default_rng(seed)
    return " ".join("".join(pick.choice(list("aeioulnrst"), pick.integers(2, 9))) for _ in range(n))


def test_repeated_rows_are_kept_once(spark):
    shared = prose(1, 60)
    texts = [(1, shared + " " + prose(2)), (2, prose(3) + " " + shared), (2, prose(4) + " " + shared)]
    rows = [(i, text, "en", "x", len(text)) for i, text in texts]
    docs = spark.createDataFrame(rows * 3, SCHEMA)
    assert sorted(drop_near_duplicates(spark, docs, "").collect()) == sorted(rows)
    cut = cut_repeated_passages(spark, docs, "").collect()
    assert len(cut) == 9 and {r.text.strip() for r in cut} == {texts[0][1], prose(3), prose(4)}


def test_rows_without_an_id_are_judged_by_their_text(spark):
    rows = [(None if i < 5 else i, prose(i), "en", "x", 1) for i in range(40)] + [(None, "too short", "en", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    good = drop_poor_texts(spark, docs, "")
    assert {r.text for r in good.where("doc_id is null").collect()} == {prose(i) for i in range(5)}
    assert drop_near_duplicates(spark, good, "").where("doc_id is null").count() == 5
