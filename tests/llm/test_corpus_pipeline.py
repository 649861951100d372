"""Every stage of the corpus pipeline on odd rows and further columns. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, n_chars long, `changed` string, `left` string, removed_lines string, quality_score string, row string, "
          "component string, `a.b` string")


def words(seed, count):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(count))


def junk(seed):
    return " ".join(w.upper() + "!!" for w in words(seed, 60).split())


LINE, PASSAGE = words(901, 25), words(902, 40)
TEXTS = {
    1: words(1, 80), 2: words(1, 80) + " more",  # near copies
    3: f"{words(3, 30)}\n{LINE}\n{words(4, 30)}", 4: f"{words(5, 30)}\r\n{LINE}\n{words(6, 30)}",
    5: f"{words(7, 30)} x{PASSAGE} {words(8, 30)}", 6: f"{words(9, 30)} � \x1a0 y{PASSAGE} {words(10, 30)}", 7: LINE, 8: None, 9: "", 10: "one", 11: junk(11),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    learned = [(100 + i, words(100 + i, 60) if i % 2 else junk(100 + i)) for i in range(120)]
    rows = [(i, t, None if t is None else len(t), *"bcdefgh") for i, t in [*TEXTS.items(), *learned]]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, (i % 2), 0) for i, _ in learned], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_do_their_work_and_keep_all_columns(spark, folder):
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns, name
        found[name] = {r["doc_id"]: r for r in result.collect()}
        assert all(tuple(r)[3:] == tuple("bcdefgh") and (r["text"] is None or r["n_chars"] == len(r["text"])) for r in found[name].values()), name
    quality, lines, near, passages = ({i: r["text"] for i, r in rows.items() if i < 100} for rows in found.values())
    assert 11 not in quality and quality.items() >= {i: t for i, t in TEXTS.items() if i in (1, 3, 5)}.items()
    assert lines == {i: t.replace(f"{LINE}\n", "") if i == 4 else t for i, t in TEXTS.items() if i != 7}
    assert near == {i: t for i, t in TEXTS.items() if i != 2}
    assert PASSAGE in passages[5] and PASSAGE not in passages[6] and "� \x1a0 y" in passages[6] and 7 not in passages and passages[8] is None


def test_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    assert {1, 3, 4, 5, 6} <= kept and not {2, 7, 11} & kept


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, docs, folder).isEmpty() for _, stage in corpus_pipeline.STAGES)
