-- Every note's redacted text with the number of replacements of each kind.
SELECT note_id, redacted_text, n_pattern, n_known FROM redacted_notes
