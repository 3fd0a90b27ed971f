WITH nearest AS (
    SELECT way.place,
           min({'tie': round(km, 6), 'state': state, 'name': facility_name, 'km': km}) AS best
    FROM facility_distances AS way JOIN located_facilities AS there ON way.other = there.place
    WHERE is_renewable
    GROUP BY way.place
)
SELECT facility_name, state,
       best.name AS nearest_name, best.state AS nearest_state, best.km AS distance_km
FROM located_facilities LEFT JOIN nearest USING (place)
WHERE is_fossil
