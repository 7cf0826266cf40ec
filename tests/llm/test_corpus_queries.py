"""What the named corpus queries return, against plain computations over the same tables."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import duckdb

from orderwell.llm import queries


def _table(folder: str, name: str) -> list[tuple]:
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')").fetchall()


def test_archived_pages(spark, sf001, odd):
    for folder in (sf001, odd):
        pages = {page_id: (html or "").encode() for page_id, _, html in _table(folder, "pages")}
        first: dict[bytes, int] = {}
        for page_id in sorted(pages):
            first.setdefault(pages[page_id], page_id)
        expected = {
            (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if first[p] == i else ("revisit", first[p])))
            for i, p in pages.items()
        }
        found = queries.archived_pages(spark, folder)
        assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(pages)
        assert set(rows) == expected


def test_whitened_embeddings(spark, sf001, odd):
    for folder in (sf001, odd):
        whole = [row[0] for row in _table(folder, "embeddings") if row[1]]
        rows = queries.whitened_embeddings(spark, folder).collect()
        assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in sorted(whole) for c in range(1, 5)]
        assert max(r.identity_error for r in rows) < 1e-9


def test_toxicity_of_held_out_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        toxic = {doc_id: label for doc_id, _, label in _table(folder, "labels") if label is not None}
        rows = queries.toxicity_scores(spark, folder).collect()
        assert len(rows) == len(_table(folder, "documents"))
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.7) for r in rows)
        flags = {kind: [r.predicted for r in rows if r.held_out and toxic.get(r.doc_id) == kind] for kind in (0, 1)}
        assert sum(flags[0]) <= 0.03 * len(flags[0])
        assert sum(flags[1]) >= 0.75 * len(flags[1])
