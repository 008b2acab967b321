"""The ready-made jobs return one row per input row, with fixed columns, and repeat their results."""

import os

import pytest

from thermoflow.llm import queries as Q

ROW_JOBS = [
    (Q.near_duplicate_embeddings, "embeddings", "vec_id bigint, n_links bigint, component_id bigint, kept boolean"),
    (Q.archived_pages, "pages", "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"),
    (Q.repeated_strings_removed, "documents", "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"),
    (Q.url_verdicts, "pages", "page_id bigint, host string, path string, rule string, verdict string"),
    (Q.simhash_groups, "documents", "doc_id bigint, fingerprint string, component_id bigint"),
    (Q.toxicity_scores, "documents", "doc_id bigint, held_out boolean, score double, predicted int"),
    (Q.benchmark_contamination, "documents",
     "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"),
    (Q.source_mixture, "documents", "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"),
    (Q.dataset_manifest, "documents",
     "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"),
]


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job,table,columns", ROW_JOBS, ids=lambda x: getattr(x, "__name__", None))
def test_jobs_answer_for_every_row(spark, tables, job, table, columns):
    found = job(spark, tables)
    wanted = [c.split() for c in columns.split(", ")]
    assert [list(c) for c in found.dtypes[:len(wanted)]] == wanted
    key = wanted[0][0]
    ids = sorted(r[0] for r in spark.read.parquet(f"{tables}/{table}.parquet").select(key).collect())
    rows = sorted(found.collect(), key=lambda r: r[key])
    assert [r[key] for r in rows] == ids
    again = sorted(job(spark, tables).collect(), key=lambda r: r[key])
    assert again == rows


def test_packed_pieces_fill_sequences_without_gaps(spark, tables):
    ends = {}
    rows = Q.packed_sequences(spark, tables).collect()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(r.length for r in rows) // 4096)
    assert {r.doc_id for r in rows} == {r.doc_id for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
