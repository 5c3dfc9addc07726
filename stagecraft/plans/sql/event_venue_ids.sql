-- The venue id of every occurrence of each event, in stored order.
SELECT id AS event_id, list_transform(occurrences, lambda o: o.space.id) AS venue_ids
FROM venue_events_raw
