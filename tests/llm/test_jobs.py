import hashlib
import os
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from galewatch.llm import jobs
from galewatch.llm.corpus import read_corpus_table
from galewatch.llm.jobs_sql import NEAR_DUPLICATE_CLUSTERS_SQL
from galewatch.storage.workspace import stage_table
from tests.comparing import assert_same_rows
from tests.llm.making import make_corpus, make_edge_case_documents, split_words


def documents(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def test_near_duplicates_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            jobs.near_duplicates(spark, data_dir),
            connection.sql(NEAR_DUPLICATE_CLUSTERS_SQL).to_arrow_table(),
        )


def test_digests_match_tokenizers_library(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.ENCODING_TOKENIZER))
    )
    texts = documents(data_dir)
    for doc_id, n_tokens, *digests in jobs.encoding_digests(spark, data_dir).collect():
        ids = tokenizer.encode(texts.pop(doc_id), add_special_tokens=False).ids
        payloads = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert n_tokens == len(ids) and digests == [
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        ]
    assert not texts


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, data_dir):
    rows = jobs.language_model_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize(
    ("job", "label", "judgeable"),
    # Low-quality text can inherit its source text's toxic label without retaining any of the toxic words.
    [
        (jobs.toxicity_scores, "toxic", "toxic = 0 or quality = 1"),
        (jobs.quality_scores, "quality", "true"),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_accuracy_in_both_classes(
    spark, larger_data_dir, job, label, judgeable
):
    labels = read_corpus_table(spark, larger_data_dir, "labels").where(judgeable)
    labelled_predictions = (
        job(spark, larger_data_dir).where("held_out").join(labels, "doc_id")
    )
    positive_rates = dict(
        labelled_predictions.groupBy(label).avg("predicted").collect()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.95


def test_every_pipeline_stage_takes_effect(spark, data_dir):
    rows = [*documents(data_dir).items(), *make_edge_case_documents()]
    passage = " ".join(
        max(
            (text for _, text in rows[:200]),
            key=lambda text: len(set(split_words(text))),
        ).split()[:60]
    )
    tables = [
        make_corpus(
            spark,
            [
                (doc_id, f"{text} {passage}" if doc_id in range(190, 200) else text)
                for doc_id, text in rows
            ],
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(stage_table(stage(spark, tables[-1], data_dir)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, deduplicated, passage_deduplicated, mixed, encoded = (
        table.collect() for table in tables
    )
    assert set(deduplicated) < set(filtered) < set(raw) and len(
        deduplicated
    ) > 0.6 * len(raw)
    n_before, n_after = (
        sum(passage in " ".join(row.text.split()) for row in table)
        for table in (deduplicated, passage_deduplicated)
    )
    assert n_before > 1 and n_after == 1
    word_counts = [
        sum(len(split_words(row.text)) for row in table)
        for table in (passage_deduplicated, mixed)
    ]
    assert (
        set(mixed) <= set(passage_deduplicated)
        and word_counts[1] > 1.2 * word_counts[0]
    )
    assert sorted((row.doc_id for row in encoded), key=repr) == sorted(
        (row.doc_id for row in mixed), key=repr
    )


def test_encode_tokens_returns_digest_of_decoded_ids(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.ENCODING_TOKENIZER))
    )
    rows = corpus_pipeline.encode_tokens(
        spark, read_corpus_table(spark, data_dir), data_dir
    ).collect()
    decoded = (tokenizer.decode(row.ids, skip_special_tokens=False) for row in rows)
    assert rows and [row.decoded_sha256 for row in rows] == [
        hashlib.sha256(text.encode()).hexdigest() for text in decoded
    ]


def test_pipeline_runs_on_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result.isEmpty()
    )
