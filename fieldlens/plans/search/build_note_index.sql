-- The postings of the redacted notes.
SELECT note_id, term, tf, doc_len, df FROM note_postings
