"""Per-stage and end-to-end tests for the corpus pipeline. The injected test documents are synthetic."""

import pytest
import sentencepiece

import corpus_pipeline
from arrivalcast.llm.queries import load_production_tokenizer
from arrivalcast.llm.secret_scan import REDACTION_MARKER
from arrivalcast.llm.tables import saved
from arrivalcast.sources.tables import load_table, create_stats_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    replace_random_words,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.mark.side_by_side
def test_each_stage_filters_or_redacts_only_targeted_documents(spark, data_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(data_dir, "labels") if row["quality"]
    }
    source_texts = [
        row["text"]
        for row in read_table_rows(data_dir, "documents")
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 3000
    ]
    unseen_texts = [
        " ".join(text.split()[::-1]) for text in dict.fromkeys(source_texts)
    ]
    cases = {
        "clean": unseen_texts[0],
        "junk": unseen_texts[1].upper().replace(" ", "!! "),
        "copy": unseen_texts[0],
        "near copy": replace_random_words(unseen_texts[0], 0, 3),
        "leak": f"{unseen_texts[2]}\n{read_table_rows(data_dir, 'benchmark')[0]['text']}",
        "secret": f"{unseen_texts[3]} password: not-a-real-one",
    }
    doc_ids = dict(zip(cases, range(10**6, 10**7)))
    docs_df = load_table(spark, data_dir, "documents")
    injected_rows = [
        (doc_ids[case], text, None, None, len(text))
        for case, text in [*cases.items(), ("clean", unseen_texts[0])]
    ]
    docs_df = with_conflicting_columns(
        docs_df.union(create_stats_table(spark, injected_rows, docs_df.schema)),
        "secrets",
        "ids",
    )

    columns, remaining_cases = docs_df.columns, list(cases)
    for (name, stage), dropped_cases in zip(
        corpus_pipeline.STAGES, [["junk"], ["copy", "near copy"], ["leak"], []]
    ):
        docs_df, remaining_cases = saved(stage(spark, docs_df, data_dir)), [
            case for case in remaining_cases if case not in dropped_cases
        ]
        assert docs_df.columns == columns
        assert {row.doc_id for row in docs_df.filter("doc_id >= 1e6").collect()} == {
            doc_ids[case] for case in remaining_cases
        }, name

    expected_texts = {
        doc_ids["clean"]: unseen_texts[0],
        doc_ids["secret"]: f"{unseen_texts[3]} {REDACTION_MARKER}",
    }
    retained_df = docs_df.filter("doc_id >= 1e6")
    assert_same_rows(
        retained_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()],
    )
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=load_production_tokenizer().content, add_bos=True, add_eos=True
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, retained_df, data_dir)
    assert_same_rows(
        encoded_df.select("doc_id", "ids"),
        [
            (doc_id, reference_tokenizer.encode(text))
            for doc_id, text in expected_texts.items()
        ],
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_pipeline_retains_most_documents_without_duplicate_ids(spark, text_dirs, kind):
    result_df = corpus_pipeline.run(spark, text_dirs[kind])
    input_count = len(read_table_rows(text_dirs[kind], "documents"))
    assert result_df.columns == ["doc_id", "ids", "n_tokens"]
    assert (
        0.6 * input_count
        <= result_df.count()
        == result_df.select("doc_id").distinct().count()
        <= 0.9 * input_count
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_stage_retains_all_null_rows(spark, data_dir, name):
    docs_df = load_table(spark, data_dir, "documents")
    all_null_df = create_stats_table(
        spark, [[None] * len(docs_df.columns)] * 2, docs_df.schema
    )
    assert dict(corpus_pipeline.STAGES)[name](spark, all_null_df, data_dir).count() == 2
