import corpus_pipeline
from hireloom.llm.corpus import read_corpus
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_table
from tests.llm.support import EDGE_CASE_ROWS, make_documents, with_conflicting_columns


def write_corpus(docs, folder) -> str:
    docs.write.parquet(f"{folder}/documents.parquet")
    create_local_table(docs.sparkSession, [], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, sample):
    tables = [read_corpus(spark, sample)]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], sample)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, non_toxic, deduplicated, redacted, mixed = (
        dict(table.select("doc_id", "text").collect()) for table in tables[:-1]
    )

    def count_words(texts):
        return sum(len(text.split()) for text in texts.values())

    assert non_toxic.items() < raw.items() and len(non_toxic) > 0.8 * len(raw)
    assert not any(" idiot " in text for text in non_toxic.values())
    assert deduplicated.items() < non_toxic.items() and len(
        set(deduplicated.values())
    ) == len(deduplicated)
    assert redacted.keys() == deduplicated.keys()
    assert all(
        redacted[doc_id] != text for doc_id, text in deduplicated.items() if "@" in text
    )
    assert (
        mixed.items() < redacted.items()
        and 0.77 < count_words(mixed) / count_words(redacted) < 0.83
    )
    assert {row.doc_id for row in tables[-1].collect()} == mixed.keys()


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(
        make_documents(spark, ["you idiot", "a plain text"], EDGE_CASE_ROWS)
    )
    first_segments = corpus_pipeline.run(spark, write_corpus(docs, tmp_path)).filter(
        "start = 0"
    )
    packed_ids = [row.doc_id for row in first_segments.collect()]
    assert (
        {1, 905, None, 2**62} <= set(packed_ids)
        and 0 not in packed_ids
        and len(set(packed_ids)) == len(packed_ids)
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(make_documents(spark), tmp_path)
    ).isEmpty()
