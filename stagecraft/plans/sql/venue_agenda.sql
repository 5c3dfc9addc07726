-- Every occurrence of every event (one copy of each document) with its day and venue name.
WITH events AS (
    SELECT DISTINCT ON (id) id, occurrences, owner FROM venue_events_raw
), venues AS (
    SELECT DISTINCT ON (id) id, name FROM venue_docs_raw
), listed AS (
    SELECT id, owner, occurrences, unnest(range(1, len(occurrences) + 1)) AS n FROM events
), flat AS (
    SELECT id, owner.name AS owner_name, n, occurrences[n] AS o FROM listed
)
SELECT f.id AS event_id, CAST(n AS INTEGER) AS occurrence_no,
       CASE WHEN regexp_full_match(o.rule.startsOn, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
            THEN CAST(TRY_CAST(o.rule.startsOn AS TIMESTAMP) AS DATE) END AS starts_on,
       o.space.id AS venue_id, v.name AS venue_name, o.space.En_Estado AS state,
       o.rule.description AS schedule, owner_name
FROM flat f LEFT JOIN venues v ON o.space.id = v.id
