SELECT row_number() OVER (
           ORDER BY line.reporting_year_end, line.state, line.reporting_entity, line.facility_name,
                    line.report_id
       ) AS export_position,
       CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM clean_facilities AS line
