-- The clean facility rows with the time at which each arrived.
SELECT clean_facilities.*, landed_at FROM clean_facilities JOIN facility_reports USING (report_id)
