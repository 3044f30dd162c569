"""Test each stage of the corpus pipeline. The abusive text and credentials are synthetic."""

from collections import Counter
from random import Random

import corpus_pipeline
from tests.comparing import collect_rows
from tests.llm.corpora import replace_random_words, generate_text, table

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, size string"
)


def write_tables(spark, folder, rows: list[tuple], labels: list[tuple]) -> str:
    table(spark, SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_changes_only_targeted_rows(spark, tmp_path):
    rng = Random(0)
    texts = [
        generate_text(rng, 80) + " nitwit dolt" * (doc_id < 30) for doc_id in range(300)
    ]
    texts += [
        texts[50],
        replace_random_words(rng, texts[60], 1),
        "the password=madeup123456 leaked",
        None,
        "",
    ]
    rows = [
        (
            doc_id,
            text,
            None,
            rng.choice(["a", "b", "b", None]),
            text and len(text),
            "mine",
        )
        for doc_id, text in enumerate(texts[:-1])
    ]
    rows += [(304, "", None, "a", 0, "mine"), rows[70]]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(10, 300)]
    folder = write_tables(spark, tmp_path, rows, labels)

    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, stage_dfs[-1], folder).write.parquet(f"{folder}/{name}")
        stage_dfs.append(spark.read.parquet(f"{folder}/{name}"))
    input_df, non_toxic_df, deduped_df, redacted_df, mixed_df, packed_df = stage_dfs
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])

    assert collect_rows(non_toxic_df) == [
        row for row in collect_rows(input_df) if row[0] >= 30
    ]
    assert collect_rows(deduped_df) == rows[30:300] + rows[302:305]
    redacted_row = (302, "the [REDACTED] leaked", None, rows[302][3], 21, "mine")
    assert collect_rows(redacted_df) == [*rows[30:300], redacted_row, *rows[303:305]]
    assert set(collect_rows(mixed_df)) < set(collect_rows(redacted_df))
    words_by_source = Counter()
    for source, size in packed_df.select("source", "size").collect():
        words_by_source[source] += size
    assert (
        words_by_source["a"] > 2 * words_by_source["b"] > 3 * words_by_source[None] > 0
    )
    assert collect_rows(packed_df, "doc_id") == collect_rows(mixed_df, "doc_id")
    assert packed_df.select("doc_id", "bin_id").distinct().count() == packed_df.count()
    assert collect_rows(corpus_pipeline.run(spark, folder)) == collect_rows(packed_df)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
