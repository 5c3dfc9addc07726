-- One copy of each museum document.
SELECT DISTINCT * FROM venue_docs_raw
