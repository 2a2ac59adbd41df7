"""Test the pipeline end to end, with an injected test case for each stage. The credential is fake."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ambulytics.llm.documents import read_documents
from ambulytics.llm.queries import ENCODING_TOKENIZER
from ambulytics.llm.tokenizer import get_tokenizer_path
from ambulytics.sources.scratch import materialize
from tests.llm.conftest import write_corpus
from tests.llm.made_up import Doc, edited, make_edge_case_docs, generate_text, words


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    clean_text = generate_text("clean", 300)
    secret = "MadeUp0123456789"
    injected_docs = [
        Doc(9001, clean_text, source="0 scarce"),
        Doc(9002, edited(clean_text, 1, 3)),
        Doc(9003, generate_text("junk", 80).replace(" ", " ### ")),
        Doc(9004, f"{generate_text('leak', 80)} password={secret}", source="0 scarce"),
    ]
    folder = write_corpus(tmp_path, make_edge_case_docs() + injected_docs).folder
    docs_df = original_df = read_documents(spark, folder)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == original_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        results[name] = docs_df.collect()

    def get_injected_ids(stage_name: str) -> list[int]:
        return sorted(
            row.doc_id for row in results[stage_name] if row.doc_id in range(9001, 9005)
        )

    assert get_injected_ids("quality_rules") == [9001, 9002, 9004]
    assert (
        get_injected_ids("near_duplicates")
        == get_injected_ids("secrets")
        == [9001, 9004]
    )
    assert secret in str(results["near_duplicates"]) and secret not in str(
        results["secrets"]
    )
    assert get_injected_ids("source_mix") == [9001] * 3 + [9004] * 3
    n_words_before, n_words_after = [
        sum(len(words(r.text)) for r in results[s]) for s in ("secrets", "source_mix")
    ]
    assert abs(n_words_before - n_words_after) <= 4

    tokenizer = Tokenizer.from_file(get_tokenizer_path(ENCODING_TOKENIZER))
    decoded = Counter(
        (row.doc_id, tokenizer.decode(row.ids, False)) for row in results["encoding"]
    )
    assert decoded == Counter((row.doc_id, row.text) for row in results["source_mix"])


def test_key_shared_by_ten_sources_is_masked_as_example_after_deduplication(
    spark, tmp_path
):
    text = f"{generate_text('tutorial', 80)} token=MadeUp0123456789"
    folder = write_corpus(
        tmp_path, [Doc(n, text, source=str(n)) for n in range(10)]
    ).folder
    deduplicated_df = read_documents(spark, folder).filter("doc_id = 0")
    assert (
        corpus_pipeline.hide_secrets(spark, deduplicated_df, folder)
        .first()
        .text.endswith("=[EXAMPLE_KEY]")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, odd_corpus, odd_docs, name, stage
):
    result = materialize(stage(spark, odd_docs, odd_corpus.folder))
    rows = result.collect()
    blank_docs = [doc for doc in odd_corpus.docs if not words(doc.text)]
    if name == "encoding":
        assert len(rows) == len(odd_corpus.docs)
        assert sum(not row.ids for row in rows) == sum(
            not doc.text for doc in blank_docs
        )
        return
    assert result.dtypes == odd_docs.dtypes and {row["back`tick"] for row in rows} == {
        "extra"
    }
    expected_blank_count = {
        "near_duplicates": len(set(blank_docs)),
        "secrets": len(blank_docs),
    }.get(name, 0)
    assert sum(not words(row.text) for row in rows) == expected_blank_count


def test_empty_corpus_produces_empty_output(spark, empty_corpus, tmp_path):
    corpus_pipeline.main([empty_corpus.folder, str(tmp_path / "ids")])
    result = spark.read.parquet(str(tmp_path / "ids"))
    assert (
        result.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
        and result.isEmpty()
    )
