"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

import hashlib
import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from netkiln.llm import plans, plans_sql
from tests.brute_force import column_values, read_rows
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def copy_tables(source_dir: str, folder, **transforms) -> str:
    """Copy the tables to `folder`, applying any row transforms given by table name."""
    for name in ("documents", "labels", "embeddings", "pages"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = transforms.get(name, list)(table.to_pylist())
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory, tiny_dir):
    """Return a directory containing the tiny tables with synthetic edge-case rows appended."""
    vectors = [None, [None] * 64, [float("nan")] * 64, [0.0] * 64]
    return copy_tables(
        tiny_dir,
        tmp_path_factory.mktemp("corpus"),
        documents=lambda rows: rows
        + [{"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, 1)],
        labels=lambda rows: [*rows, {"doc_id": -1}],
        embeddings=lambda rows: rows
        + [
            {"vec_id": -20 * n, "embedding": vector}
            for n, vector in enumerate(vectors, 1)
        ],
        pages=lambda rows: [
            *rows,
            {"page_id": -1},
            *(row | {"page_id": -2 - row["page_id"]} for row in rows[::3]),
        ],
    )


@pytest.fixture(scope="module")
def documents(folder):
    return read_rows(folder, "documents", "doc_id")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (plans.exact_neighbours, plans_sql.LARGEST_QUANTIZED_PRODUCTS),
        (plans.archived_pages, plans_sql.RESPONSES_AND_REVISITS),
    ],
    ids=["exact_neighbours", "archived_pages"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_same_rows(query(spark, folder), run_duckdb_query(folder, sql))


def test_simhash_groups(spark, folder, documents):
    fingerprints = {
        document["doc_id"]: brute_force.simhash(document["text"])
        for document in documents
    }
    groups = brute_force.hamming_components(set(fingerprints.values()), 2)
    min_doc_ids = {
        fp: min(doc_id for doc_id in fingerprints if fingerprints[doc_id] in group)
        for fp, group in groups.items()
    }
    expected = [
        (doc_id, f"{fp:016x}", min_doc_ids[fp]) for doc_id, fp in fingerprints.items()
    ]
    assert sorted(plans.simhash_groups(spark, folder).collect()) == expected


def test_repeated_spans(spark, folder, documents):
    texts = [(document["text"] or "").encode() for document in documents]
    expected = []
    for doc_id, text, spans in zip(
        column_values(documents, "doc_id"),
        texts,
        brute_force.find_duplicate_spans(texts, 100),
    ):
        deduped_text = brute_force.remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(deduped_text),
                len(spans),
                hashlib.sha256(deduped_text).hexdigest(),
            )
        )
    assert sorted(plans.repeated_spans(spark, folder).collect()) == expected


def test_stored_tokens(spark, folder, documents, ids_of):
    token_ids = [[*ids_of(document["text"]), 2] for document in documents]
    starts = itertools.accumulate(map(len, token_ids), initial=0)
    checksums = map(zlib.crc32, map(brute_force.id_bytes, token_ids))
    expected = list(
        zip(column_values(documents, "doc_id"), starts, map(len, token_ids), checksums)
    )
    assert sorted(plans.stored_tokens(spark, folder).collect()) == expected


def expected_pieces(documents: list[dict], ids_of) -> Counter:
    pieces_per_doc = (
        brute_force.pieces(document["doc_id"], [*ids_of(document["text"]), 0], 2048)
        for document in documents
    )
    return Counter(itertools.chain(*pieces_per_doc))


def test_packed_pieces(spark, folder, documents, ids_of):
    packed_rows = plans.packed_pieces(spark, folder).collect()
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(documents, ids_of)
    assert (
        sum(row.length for row in packed_rows)
        / (2048 * len({row.sequence_id for row in packed_rows}))
        > 0.98
    )


def test_source_mix(spark, folder, documents):
    report = plans.source_mix(spark, folder).toPandas().fillna({"source": "~"})
    sources = report.groupby("source").agg(
        {"size": "sum", "target": "first", "taken": "sum"}
    )
    target_per_weight = (sources.target / np.resize([5, 2, 1], len(sources)))[
        sources.target < 2 * sources["size"]
    ]
    assert len(report) == len(documents) and (report.taken <= 2 * report["size"]).all()
    assert (
        sources.target.sum() == pytest.approx(1.5 * report["size"].sum())
        and np.ptp(target_per_weight) < 1e-6
    )
    assert (
        (sources.taken - sources.target).abs()
        <= report.groupby("source")["size"].max() / 2 + 1
    ).all()


def test_approximate_neighbours(spark, folder):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(folder, "embeddings")
        if row["vec_id"] >= 0
    }
    expected = brute_force.top_k(
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0},
        vectors,
        20,
    )
    actual = sorted(plans.approximate_neighbours(spark, folder).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[:3:2] for row in actual} & {row[:3:2] for row in expected}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(plans.quality_scores, "quality"), (plans.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path, query, label
):
    def flip_held_out_labels(rows):
        return [
            row | {label: 1 - row[label]} if is_held_out(row["doc_id"]) else row
            for row in rows
        ]

    def drop_metadata_and_reverse(rows):
        return [
            {"doc_id": row["doc_id"], "text": row["text"]} for row in reversed(rows)
        ]

    scored_rows = collect_rows(query(spark, sample_dir))
    modified_dir = copy_tables(
        sample_dir,
        tmp_path,
        labels=flip_held_out_labels,
        documents=drop_metadata_and_reverse,
    )
    assert_same_rows(query(spark, modified_dir), scored_rows)
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in scored_rows)
    true_labels = {
        row["doc_id"]: row[label]
        for row in read_rows(sample_dir, "labels")
        if is_held_out(row["doc_id"])
    }
    assert (
        np.mean(
            [
                row["predicted"] == true_labels[row["doc_id"]]
                for row in scored_rows
                if row["doc_id"] in true_labels
            ]
        )
        >= 0.92
    )


def test_each_pipeline_stage_processes_full_output_of_previous_stage(
    spark, folder, tmp_path, ids_of
):
    raw_df = spark.read.parquet(f"{folder}/documents.parquet")
    null_id_df = raw_df.where("doc_id IN (5, 6)").selectExpr(
        "null", "reverse(text)", "lang", "source", "n_chars"
    )
    df = with_conflicting_columns(
        raw_df.union(raw_df.where("doc_id < 3")).union(null_id_df)
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, folder).write.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(
            collect_rows(df := spark.read.parquet(f"{tmp_path}/{name}"))
        )
    filtered, doc_deduped, span_deduped, mixed, packed = stage_outputs
    assert all(
        list(rows[0]) == [*raw_df.columns, *CONFLICTING_COLUMNS]
        for rows in stage_outputs[:-1]
    )

    labels = [row for row in read_rows(folder, "labels") if row["quality"] is not None]
    assert (
        np.mean(
            [
                (row["doc_id"] in column_values(filtered, "doc_id")) == row["quality"]
                for row in labels
            ]
        )
        > 0.95
    )

    groups = brute_force.hamming_components(
        {brute_force.simhash(row["text"]) for row in filtered}, 2
    )
    assert Counter(
        groups[brute_force.simhash(row["text"])] for row in doc_deduped
    ) == Counter(set(groups.values()))

    before, after = (
        {row["doc_id"]: row["text"] or "" for row in rows}
        for rows in (doc_deduped, span_deduped)
    )
    doc_ids = sorted(before.keys() - {None})
    for doc_id, spans in zip(
        doc_ids,
        brute_force.find_duplicate_spans(
            [before[doc_id].encode() for doc_id in doc_ids], 100
        ),
    ):
        assert after[doc_id] == brute_force.remove_spans(
            before[doc_id].encode(), spans
        ).decode(errors="ignore")
    assert len(span_deduped) == len(doc_deduped) < len(filtered) and after != before
    assert all(
        row["n_chars"] == len(row["text"])
        for row in span_deduped
        if row["text"] is not None
    )

    deduped_words, mixed_words = (
        sum(len(brute_force.words(row["text"])) for row in rows)
        for rows in (span_deduped, mixed)
    )
    assert mixed_words == pytest.approx(1.5 * deduped_words, rel=0.05) and all(
        row in span_deduped for row in mixed
    )
    assert Counter(tuple(row.values())[:5] for row in packed) == expected_pieces(
        mixed, ids_of
    )


def test_pipeline_handles_empty_tables_and_skips_completed_stages(
    spark, tiny_dir, tmp_path, monkeypatch, capsys
):
    input_dir = copy_tables(
        tiny_dir, tmp_path, documents=lambda rows: [], labels=lambda rows: []
    )
    assert corpus_pipeline.run(spark, input_dir, f"{tmp_path}/output").collect() == []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", input_dir, f"{tmp_path}/output"]
    )
    corpus_pipeline.main()
    assert capsys.readouterr().out.count(": 0 rows") == len(corpus_pipeline.STAGES)
