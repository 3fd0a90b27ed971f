"""End-to-end tests for the five-stage corpus pipeline."""

from collections import Counter

import corpus_pipeline
from gridledger.llm.corpus import read_documents
from gridledger.storage.scratch import materialize
from tests.llm.documents import make_documents, prose, with_conflicting_columns


def write_tables(spark, data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def results_by_stage(spark, data_dir):
    docs = read_documents(spark, data_dir)
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [prose(300, seed) for seed in range(300)]
    # The corrupted texts and the password are synthetic test data.
    corrupted = [
        prose(300, seed).upper().replace(" ", "### ") for seed in range(300, 330)
    ]
    text_with_secret = f"{prose(300, 330)} password=made-up-value end"
    texts = [*clean, *corrupted, text_with_secret, clean[1], f"{clean[2]} tavo"]
    docs = make_documents(spark, texts, sources=["a", "b", "c", *["hot"] * 7])
    labels = [(n, int(n < 300)) for n in range(0, 330, 2)]
    data_dir = write_tables(spark, tmp_path, docs, labels)
    filtered, deduplicated, masked, mixed, packed = results_by_stage(spark, data_dir)

    assert sorted(row.doc_id for row in filtered) == [*range(300), 330, 331, 332]
    assert sorted(row.doc_id for row in deduplicated) == [*range(300), 330]
    (masked_row,) = set(masked) - set(deduplicated)
    assert len(masked) == len(deduplicated)
    assert masked_row.text.endswith(" [SECRET] end") and masked_row.n_chars == len(
        masked_row.text
    )
    source_counts = Counter(row.source for row in mixed)
    assert (
        set(mixed) < set(masked)
        and 115 < source_counts.pop("hot") < 140
        and min(source_counts.values()) > 27
    )
    assert sorted(row.doc_id for row in packed) == sorted(row.doc_id for row in mixed)


def test_packing_preserves_mix_order(spark, tmp_path, many_partitions):
    # No two of these texts fit in one sequence.
    texts = [" ".join(["word"] * (4200 + 50 * i)) for i in range(24)]
    mixed_df = corpus_pipeline.mix(
        spark, make_documents(spark, texts, sources="abc"), str(tmp_path)
    )
    packed_df = corpus_pipeline.pack(
        spark, materialize(mixed_df), str(tmp_path)
    ).orderBy("sequence_id")
    assert [row.doc_id for row in packed_df.collect()] == [
        row.doc_id for row in mixed_df.collect()
    ]


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, odd_docs, tmp_path
):
    data_dir = write_tables(spark, tmp_path, with_conflicting_columns(odd_docs), [])
    *_, mixed, packed = results_by_stage(spark, data_dir)
    expected = {row for row in read_documents(spark, data_dir).collect() if row.text}
    assert Counter(mixed) == Counter(expected)
    assert {row.doc_id for row in packed} == {row.doc_id for row in expected}


def test_empty_corpus_returns_no_sequences(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, no_docs, [])).collect()
        == []
    )
