WITH RECURSIVE reached(place, other) AS (
    SELECT place, place FROM located_facilities
    UNION
    SELECT reached.place, step.other
    FROM reached JOIN facility_distances AS step ON reached.other = step.place AND km <= 2
)
SELECT here.facility_name, here.state,
       arg_min(member.facility_name, member.place) AS hub_name,
       arg_min(member.state, member.place) AS hub_state,
       count(*) AS hub_size,
       sum(member.tonnes) AS hub_emissions
FROM located_facilities AS here
JOIN reached USING (place)
JOIN located_facilities AS member ON reached.other = member.place
GROUP BY ALL
