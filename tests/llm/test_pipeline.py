import numpy as np
import pyarrow.compute as pc
from tokenizers import Tokenizer

import corpus_pipeline
from colophon.llm import queries
from colophon.llm.groups import store
from tests.llm.corpora import (
    write_data_folder,
    make_document_table,
    documents,
    are_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = "All rights reserved by the authors."
    rows = [
        (0, "too short to keep"),
        (1, f"{generate_text(600, 1)}\n{footer}\ntoo short to keep"),
        (2, f"{generate_text(100, 2)}\n{footer[:-1]}"),
        (3, generate_text(100, 2)),
        (4, generate_text(100, 2).title()),
        # Fake credential, for testing only.
        (5, f"{generate_text(100, 5)} password=correct.horse"),
        (6, None),
    ]
    table = make_document_table(rows)
    table = table.append_column("n_chars", pc.utf8_length(table["text"]))
    pieces_df = corpus_pipeline.run(spark, write_data_folder(tmp_path, documents=table))
    tokens_by_doc = {}
    for piece in pieces_df.orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == {
        1: rows[1][1],
        2: generate_text(100, 2),
        5: f"{generate_text(100, 5)} password=[SECRET]",
    }


def test_stages_handle_edge_case_rows_and_preserve_schema(spark):
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows()),
        "document",
        "kept",
        "n_lines",
        "secrets",
    )
    input_df = docs_df.selectExpr("*", "CAST(length(text) AS long) AS n_chars")
    row_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = store(stage(spark, input_df, ""), name)
        rows = result_df.collect()
        assert (
            result_df.dtypes == input_df.dtypes
            and are_conflicting_columns_preserved(rows)
        )
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        row_counts.append(len(rows))
    assert row_counts == [8, 13, 9, 14]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, documents=make_document_table([]))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
