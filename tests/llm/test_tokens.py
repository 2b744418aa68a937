from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from panelforge.llm.packing import best_fit_decreasing, pack_documents
from panelforge.llm.token_counts import count_tokens, document_token_counts


def test_counts_equal_the_tokenizer(spark, odd_docs, no_docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    found = count_tokens(odd_docs, vocabulary).collect()
    texts = sorted((r.doc_id or 0, r.text or "") for r in odd_docs.collect())
    expected = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids))
                for i, t in texts]
    assert sorted((r.id or 0, r.n_bytes, r.n_tokens) for r in found) == expected
    assert count_tokens(no_docs, vocabulary).count() == 0


def test_counts_of_documents_equal_the_tokenizer(spark, sf0001, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in document_token_counts(spark, sf0001).collect():
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.over_limit) == (n, n > 512)


def test_best_fit_fills_the_fullest_bin_that_has_room():
    assert best_fit_decreasing([5, 6, 4, 3, 10, 2], 10) == [[4], [1, 2], [0, 3, 5]]


def test_packed_sequences_hold_every_text_again(spark, odd_docs, no_docs, vocabulary):
    library, length = Tokenizer.from_file(vocabulary), 64
    parts = defaultdict(list)
    for row in pack_documents(odd_docs, vocabulary, length).collect():
        ids = np.frombuffer(row.input_ids, "<u2")
        positions = np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == length and row.cu_seqlens[-1] <= length
        for doc, offset, start, end in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens,
                                           row.cu_seqlens[1:]):
            assert positions[start:end].tolist() == list(range(end - start))
            parts[doc].append((offset, ids[start:end].tolist()))
    for row in odd_docs.filter("doc_id != 6").collect():
        ids = [i for _, part in sorted(parts[row.doc_id]) for i in part]
        assert ids == [*library.encode(row.text or "", add_special_tokens=False).ids, 50256]
    assert len(parts[6]) == 2 and parts[6][0] == parts[6][1] and len(parts[None]) == 1
    assert pack_documents(no_docs, vocabulary).count() == 0
