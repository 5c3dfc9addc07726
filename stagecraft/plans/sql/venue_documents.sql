-- The museum documents, unchanged.
SELECT * FROM venue_docs_raw
