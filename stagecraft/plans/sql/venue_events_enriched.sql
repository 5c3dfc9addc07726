-- Each event with its first venue's name and state; unknown venues give NULLs.
WITH venues AS (SELECT DISTINCT id, name, En_Estado FROM venue_docs_raw)
SELECT e.id AS event_id, e.occurrences[1].space.id AS venue_id,
       v.name AS venue_name, v.En_Estado AS venue_state
FROM venue_events_raw e LEFT JOIN venues v ON v.id = e.occurrences[1].space.id
