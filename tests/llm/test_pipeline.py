import corpus_pipeline
from stillwatch.runtime import materialize
from tests.llm.test_packing import assert_packed
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_each_stage_drops_expected_documents(spark, tokenizer):
    banner = "Visit our made-up shop for all that you need"
    article = generate_text(99, 5000)
    clean_texts = {n: generate_text(n, 100) for n in range(8)} | {8: article}
    bad_texts_by_stage = {
        "quality_rules": [
            *EDGE_CASE_TEXTS,
            "spam " * 100,
            f"{banner}\nand little else",
        ],
        "language_id": [" ".join(map(str, range(50)))],
        "exact_dedup": [
            clean_texts[0].replace(" ", "  "),
            f"{clean_texts[1]}\n{banner.upper()}",
        ],
        "near_dedup": [article.upper(), article + " postscript"],
    }
    rows = [(n, f"{banner}\n{text}", "aa", "site") for n, text in clean_texts.items()]
    dropped_ids_by_stage = {}
    for stage, texts in bad_texts_by_stage.items():
        dropped_ids_by_stage[stage] = set(range(len(rows), len(rows) + len(texts)))
        rows += [(n, text, None, "site") for n, text in enumerate(texts, len(rows))]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[2]]))
    expected_dtypes = docs.dtypes
    remaining_ids = set(range(len(rows)))

    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, "unused"))
        remaining_ids -= dropped_ids_by_stage[name]
        assert (
            docs.dtypes == expected_dtypes
            and {row["doc_id"] for row in collect_rows(docs)} == remaining_ids
        ), name
    assert sorted((row["doc_id"], row["text"]) for row in collect_rows(docs)) == list(
        clean_texts.items()
    )
    assert_packed(
        collect_rows(packing_stage(spark, docs, "unused")),
        collect_rows(docs),
        tokenizer,
    )


def test_packs_most_documents_and_skips_persisted_stages_on_rerun(
    spark, corpus, tmp_path, monkeypatch
):
    packed = corpus_pipeline.run(spark, corpus, str(tmp_path))
    assert 750 < packed.filter("start = 0").count() < 900
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, corpus, str(tmp_path)).count() == packed.count()


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
