"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import random

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import prose, with_conflicting_columns
from tripclock.frames import create_local_df


def write_corpus(spark, data_dir, documents, labels, items):
    tables = {
        "documents": create_local_df(
            spark, documents, "doc_id long, text string, source string"
        ),
        "labels": create_local_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        with_conflicting_columns(df, "score", "size").write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path, out_dir):
    rng = random.Random(1)
    question = prose(rng, 30)
    long_text = prose(rng, 5000)
    texts = {i: prose(rng, 80) for i in range(150)} | {150: long_text, 151: None}
    texts |= {
        i: " zork ".join(prose(rng, 20) for _ in range(4)) for i in range(200, 230)
    }
    texts |= {
        300: texts[0],
        301: "",
        400: long_text + " more",
        500: f"{prose(rng, 40)} {question}",
    }
    documents = [(i, text, ["web", "books", None][i % 3]) for i, text in texts.items()]
    documents += [documents[1], (None, texts[2], "web")]
    labels = [(i, int(200 <= i < 230)) for i in texts]
    data_dir = write_corpus(spark, tmp_path, documents, labels, [(1, question)])

    blocks = corpus_pipeline.run(spark, data_dir, out_dir).collect()
    clean_ids = list(range(152))
    expected_ids_by_stage = {
        "toxicity": [*clean_ids, 1, 300, 301, 400, 500, None],
        "exact_dedup": [*clean_ids, 400, 500],
        "near_dedup": [*clean_ids, 500],
        "decontamination": clean_ids,
    }
    for stage, ids in expected_ids_by_stage.items():
        stage_df = spark.read.parquet(f"{out_dir}/{stage}")
        assert (
            stage_df.schema
            == spark.read.parquet(f"{data_dir}/documents.parquet").schema
        )
        assert sorted((row.doc_id for row in stage_df.collect()), key=str) == sorted(
            ids, key=str
        )
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= set(clean_ids)
    assert (
        abs(
            sum(block.n_words for block in blocks)
            - sum(len(brute_force.words(texts[i])) for i in clean_ids)
        )
        <= 1
    )


def test_empty_corpus_produces_no_blocks(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).count()
        == 0
    )


def test_cli_reports_row_count_per_stage(spark, tmp_path, out_dir, monkeypatch, capsys):
    stages = [
        ("all", lambda _, docs, __: docs),
        ("odd", lambda _, docs, __: docs.filter("doc_id % 2 = 1")),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    data_dir = write_corpus(
        spark, tmp_path, [(i, "text", "web") for i in range(5)], [], []
    )
    corpus_pipeline.main(["--data", data_dir, "--out", out_dir])
    assert capsys.readouterr().out.splitlines() == ["all: 5 rows", "odd: 2 rows"]
