-- Six text columns per event: first occurrence's venue, start and state, all descriptions.
SELECT CAST(occurrences[1].space.id AS VARCHAR) AS venue_id,
       occurrences[1].rule.startsOn AS starts_on,
       CASE WHEN occurrences IS NOT NULL THEN coalesce(array_to_string(list_transform(occurrences, lambda o: o.rule.description), ', '), '') END AS schedule,
       shortDescription AS summary,
       occurrences[1].space.En_Estado AS state,
       owner.name AS owner_name
FROM venue_events_raw
