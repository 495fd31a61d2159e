import corpus_pipeline
from courtledger.llm.corpus import read_table
from courtledger.operators.lineage import stage
from tests.comparing import collect_sorted
from tests.llm.samples import generate_prose, with_conflicting_columns, write_corpus
from tests.settings import losing_shuffle_files


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    clean = [(seed, generate_prose(seed)) for seed in range(100)] + [
        (100, generate_prose(100, 9000)),
        (None, generate_prose(101)),
    ]
    # The insults are made up for the test.
    toxic = [
        (seed, f"{generate_prose(seed)} grubface grubbrain") for seed in range(200, 230)
    ]
    low_quality = [
        (300, None),
        (301, ""),
        (302, generate_prose(302, 20)),
        (303, generate_prose(303).replace(" ", " | ")),
    ]
    duplicates = [(400, clean[1][1]), (401, clean[100][1] + " indeed"), clean[2]]
    labels = [
        (doc_id, None, int(doc_id >= 200)) for doc_id, _ in clean[:90] + toxic[:25]
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=duplicates + low_quality + toxic + clean, labels=labels
    )

    docs_df = input_df = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents"),
        "score",
        "kept",
        "component_id",
        "offset",
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, apply_filter), expected in zip(
        filters,
        (clean + duplicates + low_quality, clean + duplicates, clean),
        strict=True,
    ):
        docs_df = stage(apply_filter(spark, docs_df, corpus_dir))
        assert docs_df.columns == input_df.columns
        assert sorted(collect_sorted(docs_df, "doc_id", "text"), key=repr) == sorted(
            expected, key=repr
        )
    chunks = collect_sorted(pack(spark, docs_df, corpus_dir), "doc_id", "piece")
    assert [doc_id for doc_id, chunk_index in chunks if chunk_index == 0] == [
        None,
        *range(101),
    ] and (100, 1) in chunks


def test_shuffle_file_loss_does_not_affect_output(spark, small_data):
    with losing_shuffle_files(spark, times=4, every_seconds=2.5):
        actual = collect_sorted(corpus_pipeline.run(spark, small_data))
    assert actual and actual == collect_sorted(corpus_pipeline.run(spark, small_data))


def test_empty_corpus_returns_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
