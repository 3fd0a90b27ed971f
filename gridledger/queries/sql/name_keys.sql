-- The three matching keys of every name.
WITH stems AS (
    SELECT *,
           ['pty', 'ltd', 'limited', 'proprietary', 'corporation', 'corp', 'company', 'co']
               AS legal,
           ['nsw', 'vic', 'qld', 'sa', 'wa', 'tas', 'nt', 'act'] AS states,
           ['solar', 'wind', 'hydro', 'power', 'station', 'farm', 'plant', 'battery', 'renewable',
            'energy', 'project', 'projects', 'development', 'developments'] AS generic,
           '[\pZ\t-\r\x85]+-[\pZ\t-\r\x85]+' AS dash,
           regexp_replace(
               regexp_replace(
                   base, dash || '(solar|wind|hydro|battery|biomass|gas|coal|diesel|oil)[^\n]*$', ''
               ),
               dash || '(' || array_to_string(states, '|') || ')$', ''
           ) AS stem
    FROM spelled_out_names
), words AS (
    SELECT *,
           [w FOR w IN regexp_extract_all(stem, '[\pL\pN_]+')
            IF NOT list_contains(legal, w)] AS whole,
           [r FOR r IN flatten([regexp_extract_all(w, '[a-z0-9]+') FOR w IN whole])
            IF NOT list_contains(states, r)] AS runs,
           [r FOR r IN runs IF NOT list_contains(legal || generic, r)] AS distinctive
    FROM stems
)
SELECT raw_name,
       coalesce(array_to_string(regexp_extract_all(base, '[a-z0-9]+'), ' '), '') AS exact,
       coalesce(array_to_string(runs, ' '), '') AS canonical,
       coalesce(array_to_string(distinctive, ' '), '') AS core
FROM words
